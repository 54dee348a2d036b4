"""Analyse the site's internal link graph, as inferred from referrers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substr, when

from accesslens.functions import log_line, urls
from accesslens.functions.status import is_error
from accesslens.operators.graphs import find_shortest_paths
from accesslens.sources.requests import log_requests
from accesslens.sources.workspace import materialize

DEFAULT_SITE = "https://www.tolvena.example"
HOME_PATH = "/"


def find_shortest_click_routes(requests: DataFrame, site: str) -> DataFrame:
    """Return each requested path's error count, minimum `clicks` from home and predecessor (`via`).

    `site` is the scheme and host prefix that identifies internal referrers.
    """
    referrer = log_line.referrer(col("line"))
    referrer_path = urls.path(substr(referrer, lit(len(site) + 1)))
    links = materialize(
        requests.groupBy(
            when(referrer.startswith(site + HOME_PATH), referrer_path).alias("src"),
            urls.path("resource").alias("dst"),
        ).agg(count_if(is_error()).alias("errors"))
    )
    routes = find_shortest_paths(links.filter(col("src").isNotNull()), HOME_PATH)
    click_depth = when(col("path") == HOME_PATH, 0).otherwise(col("hops"))
    return (
        links.groupBy(col("dst").alias("path"))
        .agg(F.sum("errors").alias("errors"))
        .join(routes.withColumnRenamed("node", "path"), "path", "left")
        .select("path", "errors", click_depth.alias("clicks"), "via")
    )


def error_click_depth(
    spark: SparkSession, data_dir: str, site: str = DEFAULT_SITE
) -> DataFrame:
    """Find the shortest click route to each path, to reproduce errors and assess their exposure."""
    return find_shortest_click_routes(log_requests(spark, data_dir), site)
