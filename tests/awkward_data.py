"""Small test tables with a high proportion of edge cases, ties and boundary values.

All data is synthetic, including the deliberately corrupted lines and payloads.
"""

from datetime import timedelta
from random import Random

from accesslens.metrics import ALL_METRICS
from tests.support import timestamp_at

HOSTS = ["gateway"] * 8 + [
    "Gateway",
    "::1",
    "\ufeffmarked",
    "h\u00a0nbsp",
    "ｚ",
    "𝒜",
    'q"]',
    "a,1)",
]
RESOURCES = (
    ["/"] * 6
    + ["/shop/item/1"] * 8
    + [
        "/Shop/item/1",
        "/shop/item/22?x=/3/",
        "/shop/{id}/1",
        "/shop/1/2/",
        "/shop/٣",
        "//",
        "//a//",
        "*",
        "?",
        "7",
        "7/8",
        "http://other.example/a/b",
        "/a?x=1,(2)[3]",
        "/k=5",
        "/m,1),(n",
        '/q"',
        "/café",
        "/cafe\u0301",
        "/ｚ",
        "/𝒜",
        "/sep\u2028/x\u0085",
        "/nul\x00/",
        "/%2F+",
        "/$1\\",
        "/" + "long" * 9_000,
    ]
)
STATUSES = [200] * 10 + [500] * 5
STATUSES += [0, 7, 302, 399, 400, 401, 404, 404, 410, 499, 503, 599, 600, 999]
SIZES = [
    "0",
    "1",
    "200",
    "007",
    "0" * 30 + "5",
    str(2**63 - 1),
    str(2**63 - 2),
    str(2**53 + 1),
]
EDGE_CASE_TIMES = [
    "01/Jan/1900:00:00:00 +1800",
    "31/Dec/2999:23:59:59 -1800",
    "31/dec/1969:23:59:59 -0000",
    "1/JAN/1970:0:00:00 +0001",
    "29/Feb/2024:12:00:00 +0545",
    "07/Apr/2024:03:00:00 +1345",
    "29/Feb/1900:00:00:00 +0000",
    "31/Apr/2024:00:00:00 +0000",
    "00/Mar/2024:00:00:00 +0000",
    "04/Mar/2024:24:00:00 +0000",
    "04/Mar/2024:23:60:00 +0000",
    "04/Mar/2024:23:59:60 +0000",
    "04/Mar/2024:00:00:00 +1801",
    "04/Mar/2024:00:00:00 +0060",
    "04/Mar/2024:00:00:00\t+0000",
    "04/Mar/2024:00:00:00\x0b+0000",
    "04/Mar/1899:00:00:00 +0000",
    "04/Mar/3000:00:00:00 +0000",
    "004/Mar/2024:00:00:00 +0000",
    "04/March/2024:00:00:00 +0000",
    "04/Mrz/2024:00:00:00 +0000",
    "04/Mar/2024:00:0:00 +0000",
    "no_clock +0000",
]
FILES = ["edge/log"] * 4
FILES += ["Edge/log", "web 1/a+b%20.log", "plain", "_hidden/.x", "é/𝒜=*.1", "/", ""]
KEYS = ["200", "404", "404", "500", "503", "0404", "7", "600", "45x"]
KEYS += [
    "/a?x=1,(2)",
    "/k=5",
    "/m,1),(n",
    "{x}",
    "[y]",
    "ｚ",
    "𝒜",
    "=",
    ",",
    "a\u00a0b",
]
METRICS = [*ALL_METRICS, "ResCodesAll", "resources", "Legacy"]
TOPICS = ["analyzedData"] * 3 + ["AnalyzedData", "ｚ", "𝒜"]
SITE = "https://www.tolvena.example"


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all six tables with their rows shuffled."""
    random = Random(seed)
    rows_by_table = {
        "log_lines": _generate_log_lines(random),
        "raw_records": _generate_raw_records(random),
        "request_archive": _generate_request_archive(random),
        "result_records": _generate_result_records(random),
        "stored_documents": _generate_stored_documents(random),
        "metric_updates": _generate_metric_updates(random),
    }
    return {
        name: random.sample(rows, len(rows)) for name, rows in rows_by_table.items()
    }


def _generate_seconds(random: Random, count: int) -> list[int]:
    """Generate non-decreasing times with gaps often at or just above a job's threshold."""
    gaps = [0] * 24 + [1] * 8 + [59, 60, 61, 299, 300, 301, 1_800, 1_801, 3_600]
    now, times = -3_600, []
    for _ in range(count):
        now += 23 * 3_600 if random.random() < 0.003 else random.choice(gaps)
        times.append(now)
    return times


def _fields(random: Random, second: int) -> list:
    offset_minutes, utc_offset = random.choice(
        [(0, "+0000"), (330, "+0530"), (-420, "-0700")]
    )
    local_time = timestamp_at(second) + timedelta(minutes=offset_minutes)
    timestamp = f"{local_time.day}/{local_time:%b/%Y}:{local_time.hour}:{local_time:%M:%S} {utc_offset}"
    resource = random.choice(RESOURCES)
    is_unavailable = resource == "/shop/item/1" and random.random() < 0.6
    return [
        random.choice(HOSTS),
        random.choice(["-", "[x", '"']),
        random.choice(["-", "y]"]),
        random.choice(EDGE_CASE_TIMES) if random.random() < 0.08 else timestamp,
        random.choice(["GET"] * 8 + ["get", "POST", '"']),
        resource,
        random.choice(["HTTP/1.1"] * 4 + ['X"', "200"]),
        503 if is_unavailable else random.choice(STATUSES),
        random.choice(SIZES),
    ]


def _generate_line(random: Random, second: int) -> str | None:
    *text_fields, status, size = _fields(random, second)
    prefix = '{} {} {} [{}] "{} {} {}"'.format(*text_fields)
    referrer = random.choice(
        [SITE + random.choice(RESOURCES[5:-1]), SITE + ".test/", "-", "", "a\\"]
    )
    suffix = random.choice(
        ["", "abc", f' "{referrer}" "agent 200"', f' "{referrer}', f'x "{referrer}"']
    )
    valid = f"{prefix} {status:03d} {size}{suffix}"
    if random.random() < 0.88:
        return valid
    endings = ["-", "- x", "-\tx", "-x", "-\u0085", "", "+1", str(2**63)]
    malformed = [
        None,
        "",
        " \t\x0b\f",
        "\u00a0",
        " " + valid,
        valid[: random.randrange(60)],
    ]
    malformed += [
        valid.replace(" ", "\t", 1),
        f"{prefix} 20 1",
        f"{prefix} 2000 1",
        f"{prefix} ٢٠٠ 1",
    ]
    return random.choice(
        malformed + [f"{prefix} {status:03d} {ending}" for ending in endings]
    )


def _generate_log_lines(random: Random) -> list[tuple]:
    ids = [-(2**63), *range(-300, 4_200, 3), *range(2**62, 2**62 + 300), 2**63 - 1]
    delays = [0] * 9 + [1_800]
    return [
        (
            line_id,
            random.choice(FILES),
            _generate_line(random, second - random.choice(delays)),
        )
        for line_id, second in zip(ids, _generate_seconds(random, len(ids)))
    ]


def _generate_raw_records(random: Random) -> list[tuple]:
    topic_partitions = [("rawLogs", 0)] * 5 + [
        ("rawLogs", 1),
        ("RAWLOGS", 0),
        ("rawlogs", -1),
    ]
    topic_partitions += [("rawLogsStaging", 0), ("rawLogs\n", 0)]
    latest_by_partition, records = {}, []
    for second in _generate_seconds(random, 1_500):
        topic_partition = random.choice(topic_partitions)
        offset, key, value = latest_by_partition.get(topic_partition, (-40, None, None))
        offset += random.choice([1] * 20 + [2, 32_768, 2**40])
        if random.random() < 0.9:
            text = _generate_line(random, second)
            key = random.choice([None, b"", offset.to_bytes(8, signed=True)[-4:]])
            value = (
                None
                if text is None
                else (text + random.choice(["", "", "\nmore"])).encode()
            )
        latest_by_partition[topic_partition] = offset, key, value
        delay = random.choice(
            [0] * 12 + [1e-6, 0.3, 0.299999, 3_600, 3_600.000001, -3_600, -3_600.5]
        )
        arrival_time = timestamp_at(
            second + delay if random.random() < 0.99 else -1_709_510_400.1
        )
        records += [
            (offset, *topic_partition, arrival_time, key, value)
        ] * random.choice([1] * 8 + [2, 3])
    return records


def _generate_request_archive(random: Random) -> list[tuple]:
    archive = []
    for request_id in range(-100, 1_500, 2):
        *fields, size = _fields(random, random.randrange(-29 * 86_400, 3_600))
        fields.append(int(size))
        # In the archive, one resource is absent, one never fails and one has a lower error rate.
        if fields[5] == "/k=5":
            continue
        if fields[5] == "//" or (fields[5] == "/shop/item/1" and request_id % 10):
            fields[7] = 200
        if random.random() < 0.15:
            index = random.randrange(9)
            edge_case_values = (
                [None, -1, 1_000]
                if index >= 7
                else [None, "", "a b", "a\tb", f"{fields[index]}\n"]
            )
            fields[index] = random.choice(edge_case_values)
        archive.append((request_id, *fields, random.random() < 0.95))
    return archive


def _generate_listing(random: Random, entry_format: str, brackets: str) -> str:
    totals = [0, 1, 1, 3, 12, 16, "007", 10**15]
    size = random.choice([0, 1, 2, 3, 5, 25])
    entries = [
        entry_format.format(random.choice(KEYS), random.choice(totals))
        for _ in range(size)
    ]
    if random.random() < 0.15:
        invalid_entries = [
            ("k", -1),
            ("k", "1" * 19),
            ("", 1),
            ("a b", 1),
            ("a\x0bb", 1),
            ("k", ""),
            ("k", "٣"),
        ]
        entries.insert(
            random.randint(0, size),
            entry_format.format(*random.choice(invalid_entries)),
        )
    text = brackets[0] + ", ".join(entries) + brackets[1]
    return random.choice(
        [text] * 25 + [text[:-1], text + "\n", " " + text, text.replace(", ", ","), ""]
    )


def _generate_result_records(random: Random) -> list[tuple]:
    records = []
    for seq in [*range(-5, 400), 2**62]:
        payload = (
            _generate_listing(random, "({},{})", "[]")
            if random.random() < 0.97
            else None
        )
        metric = random.choice([*METRICS, None])
        message = (
            seq,
            random.choice(TOPICS),
            metric,
            timestamp_at(random.randrange(9_999)),
            payload,
        )
        records += [message] * random.choice([1, 1, 1, 2])
    return records


def _generate_stored_documents(random: Random) -> list[tuple]:
    documents = [
        (
            -3,
            "huge",
            "huge",
            "Resources",
            "{" + ", ".join(f"/{n}={n % 7}" for n in range(6_000)) + "}",
        ),
        (-2, "zero", "zero", "ResCodesAll", "{200=0, 404=0}"),
        (-1, "half", "half", "ResCodes4xx", f"{{400={10**16 + 1}, 404={15 * 10**16}}}"),
    ]
    for document_id in range(70):
        topic = random.choice(TOPICS)
        metric = random.choice([*METRICS, None])
        documents.append(
            (
                document_id,
                f"{topic}_{metric}",
                topic,
                metric,
                _generate_listing(random, "{}={}", "{}"),
            )
        )
    return documents


def _generate_metric_updates(random: Random) -> list[tuple]:
    totals = [None, -(2**63), -1, 0, 1, 1, 2, 9, 2**63 - 1]
    return [
        (
            random.choice([-1, 0, 1, 2, 2**40]),
            random.choice(TOPICS),
            random.choice(METRICS),
            random.choice([*KEYS, "", "a b"]),
            random.choice(totals),
        )
        for _ in range(2_000)
    ]
