"""Physical plans: totals aggregate partially, stay JVM-side and read only needed columns."""

from tillstream.plans import ledger, topic


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_aggregate_partially_without_python(spark, sf001):
    for job in (ledger.sales_per_category, ledger.sales_per_day, ledger.sales_per_month):
        plan = _plan(job(spark, sf001))
        assert plan.count("HashAggregate") >= 2
        assert "Python" not in plan and "ArrowEval" not in plan


def test_projection_reads_only_its_columns(spark, sf001):
    df = ledger.project_category(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<product_category:string,total_sales:double>" in plan


def test_decoding_parses_once_in_generated_code(spark, sf001):
    df = topic.decode_transactions(spark, sf001)
    plan = _plan(df)
    assert "Generate" in plan and "Python" not in plan
    assert plan.count("from_json(") == 1
