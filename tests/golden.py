"""Hand-written snapshot documents with known refined rows (made up for the tests)."""

GOLDEN_LINES = [
    '{"data":[{"id":"alpha","rank":"1","symbol":"ALP","name":"Alpha","supply":"1000","maxSupply":"2100",'
    '"marketCapUsd":"20000123.456","volumeUsd24Hr":"500.5","priceUsd":"20000.123456",'
    '"changePercent24Hr":"-1.234565","vwap24Hr":"19999","explorer":"https://example.org/a"},'
    '{"id":"beta","rank":"2","symbol":"BET","name":"Beta","maxSupply":null,"priceUsd":"1",'
    '"changePercent24Hr":"0"}],"timestamp":1704067200999}',
    '{"data":[{"id":"beta","rank":"1","symbol":"BET","name":"Beta","priceUsd":"3","changePercent24Hr":"200"},'
    '{"id":"alpha","rank":"2","symbol":"ALP","name":"Alpha","priceUsd":"19000.5","changePercent24Hr":"-5"},'
    '{"id":"beta-two","rank":"3","symbol":"BET","name":"Beta Two","priceUsd":"0.5"},'
    '{"id":"dust","rank":"n/a","symbol":"DST","name":"Dust","priceUsd":"0.0000049","supply":"abc"}],'
    '"timestamp":1704153600000}',
    '{"data":[],"timestamp":1704153900000}',
    '{"error":"rate limited"}',
    "",
    '{"data":[',
]

ACTOR = "tester@host"
AT = "2024-02-01 00:00:00"


def golden_lines_df(spark):
    rows = [("golden.jsonl", i + 1, v) for i, v in enumerate(GOLDEN_LINES)]
    return spark.createDataFrame(rows, "file_name string, line_number int, value string")


def golden_history(spark):
    """The golden lines refined and given storage ids, as a stored history."""
    from pyspark.sql import functions as F

    from tickertape.operators.refine import refine
    from tickertape.sources.history_store import object_ids

    refined = refine(golden_lines_df(spark), ACTOR, AT, keep=["line_number"], position="_pos")
    with_ids = refined.withColumn(
        "_id", object_ids(F.col("ingestAt"), F.col("line_number"), F.col("_pos"))
    )
    from tickertape.schema import HISTORY_COLUMNS

    return with_ids.select(*HISTORY_COLUMNS)
