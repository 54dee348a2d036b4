SELECT * FROM {{unpack_metrics}}
