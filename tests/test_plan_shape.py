"""Physical plans: the split stays one map-only, JVM-only stage with filters pushed into the scan."""

from rowguard.plans.tables import dataset_validation


def plan_text(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_good_side_pushes_rules_into_the_scan(spark, sf0001):
    v = dataset_validation(spark, sf0001, "equity")
    plan = plan_text(v.good)
    assert "Exchange" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(quantity)" in plan
    assert "GreaterThan(price,0.0)" in plan


def test_bad_side_and_stringified_side_do_not_shuffle(spark, sf0001):
    from rowguard.operators.records import stringify

    v = dataset_validation(spark, sf0001, "equity")
    for df in (v.bad, stringify(v.bad), v.flagged):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan


def test_counts_read_only_checked_columns(spark, sf0001):
    v = dataset_validation(spark, sf0001, "equity")
    plan = plan_text(v.counts())
    assert "ReadSchema: struct<instrument:string,quantity:int,price:double,trade_date:date>" in plan


def test_rows_are_dealt_out_before_they_are_grouped(spark, sf0001):
    from rowguard.plans.profiles import row_groups
    from rowguard.plans.tables import trade

    before_exchange = plan_text(row_groups(trade(spark, sf0001, "equity"))).split("Exchange")
    assert len(before_exchange) == 2
    assert "HashAggregate" not in before_exchange[1]


def test_reconciled_rows_are_dealt_out_before_they_are_grouped(spark, sf0001):
    from rowguard.plans.validation import reconciled

    exchanged = plan_text(reconciled(dataset_validation(spark, sf0001, "equity"))).split("Exchange")
    assert len(exchanged) == 2
    assert "HashAggregate" not in exchanged[1]
