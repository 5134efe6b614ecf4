from decimal import Decimal

EXPECTED = {
    "e01": (0, "valid"),
    "e02": (2, "valid"),
    "e03": (2, "valid"),
    "e04": (1, "valid"),
    "e05": (1, "valid"),
    "e06": (0, "valid"),
    "e07": (1, "valid"),
    "e08": (1, "invalid_event_type"),
    "e09": (1, "invalid_quantity"),
    "e10": (0, "invalid_quantity"),
    "e11": (0, "missing_url"),
    "e12": (0, "missing_timestamp"),
    "e13": (-1, "Others"),
    "e14": (1, "missing_event_type"),
    None: (0, "missing_url"),
}


def test_survivor_is_chosen_before_validation(spark):
    from shoplake.operators.clean import dedup_events
    from shoplake.schemas import RAW_SCHEMA

    # Made-up copies of one id: the earlier, invalid copy must survive; NaN
    # sorts above every number and nulls come last.
    rows = [
        ("x", "u", "s", "purchase", "/k", "A", Decimal("1.00"), 1.0, "2026-03-01T10:00:01"),
        ("x", "u", "s", "PURCHASE", None, "A", Decimal("1.00"), 1.0, "2026-03-01T10:00:00"),
        ("y", "u", "s", "purchase", "/k", "A", Decimal("1.00"), float("nan"), "2026-03-01T10:00:00"),
        ("y", "u", "s", "purchase", "/k", "A", Decimal("1.00"), 5.0, "2026-03-01T10:00:00"),
        ("z", "u", "s", "purchase", "/k", "A", None, 1.0, "2026-03-01T10:00:00"),
        ("z", "u", "s", "purchase", "/k", "A", Decimal("2.00"), 1.0, "2026-03-01T10:00:00"),
    ]
    out = {r["event_id"]: r for r in dedup_events(spark.createDataFrame(rows, RAW_SCHEMA)).collect()}
    assert out["x"]["event_type"] == "PURCHASE"
    assert out["y"]["quantity"] == 5.0
    assert out["z"]["price"] == Decimal("2.00")


def test_quantity_coercion_never_fails(spark):
    from shoplake.functions.columns import coerce_quantity_col

    df = spark.createDataFrame([(v,) for v in [None, float("nan"), 2.9, -0.5, -2.9, 3e9, -3e9, 0.0]], "q float")
    got = [r[0] for r in df.select(coerce_quantity_col("q")).collect()]
    assert got == [0, 0, 2, 0, -2, 2147483647, -2147483648, 0]


def test_strict_timestamp(spark):
    from shoplake.operators.clean import parse_event_timestamp

    texts = ["2026-02-12T18:07:35", "2026-02-12T18:07:35.597", "2026-02-30T10:00:00", "2026-02-12 18:07:35",
             "2026-02-12T18:07:35Z", "1771000000", "bad", "", None, " 2026-02-12T18:07:35"]
    df = parse_event_timestamp(spark.createDataFrame([(t,) for t in texts], "event_timestamp string"))
    rows = df.collect()
    assert rows[0]["event_time"] == "18:07:35" and rows[0]["event_date"].isoformat() == "2026-02-12"
    assert all(r["event_ts"] is None and r["event_date"] is None for r in rows[1:])
