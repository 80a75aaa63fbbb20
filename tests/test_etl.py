"""End-to-end tests of the batch ETL job on a synthetic dataset small enough to verify by hand."""

from decimal import Decimal

import pytest

from ordermill.cli import main
from ordermill.plans import metrics, queries
from ordermill.plans.compare import compare_runs, compare_tables
from ordermill.plans.etl import register_result_tables, run_etl
from ordermill.plans.transform import (
    METRIC_TABLES,
    RESULT_TABLES,
    CachingStore,
    transform,
)
from ordermill.sinks.tables import generate_database_name
from ordermill.sources.folder import read_csv_sources
from ordermill.sources.schemas import (
    DELIVERED_AT,
    ENGLISH_CATEGORY,
    PURCHASED_AT,
    SourceError,
)
from tests.support import assert_same_rows, read_csv_parts, rows

EXPORTS = {
    "customers": """index,customer_id,customer_city,customer_state
0,c1,recife,PE
1,c1,natal,RN
2,c2,belem,PA
""",
    "sellers": "index,seller_id\n0,s1\n1,s1\n2,s2\n",
    "products": """index,product_id,product_category_name
0,p1,livros
1,p1,jogos
2,p2,jogos
3,p3,sem_traducao
4,p4,
""",
    "translation": """index,product_category_name,product_category_name_english
0,livros,books
1,jogos,games
""",
    "orders": """index,order_id,customer_id,order_purchase_timestamp,order_delivered_customer_date
0,o1,c1,2017-01-01 00:00:00,2017-01-02 12:00:00
1,o2,c2,2017-01-31 23:59:59,2017-01-31 23:59:59
2,o3,c9,2017-03-01 00:00:00,2018-03-01 00:00:00
3,o4,c1,2017-03-01 00:00:00,2018-03-01 00:00:01
4,o5,c2,2017-04-10 00:00:00,2017-04-09 00:00:00
5,o6,c2,junk,
6,o7,c1,2017-05-05 00:00:00,
""",
    "order_items": """index,order_id,product_id,price,freight_value,gift note
0,o1,p1,100.00,10.00,for you
1,o1,p2,50.00,,
2,o2,p2,NA,5.00,
3,o3,p3,20.00,2.00,
4,o4,p4,30.00,3.00,
5,o5,p9,40.00,4.00,
6,o6,p1,7.00,0.50,
7,o99,p1,999.00,1.00,
""",
    "order_reviews": '''index,order_id,review_score,comment
0,o1,5,"two lines,
with ""quotes"""
1,o1,3,ok
2,o2,1,late
3,o3,,
4,o7,2,ok
5,o99,4,ok
''',
    "order_pymts": "order_id,amount\no1,160.00\n",
    "geoloc": "index,zip,city\n0,01037,recife\n1,01037,recife\n",
}

METRICS = {
    "monthly_revenue": [
        ("2017-01", 165),
        ("2017-03", 55),
        ("2017-04", 44),
        ("NaT", 7.5),
    ],
    "top_categories": [("books", 117.5), ("games", 55)],
    "delivery_metrics": [("2017-01", 1.0), ("2017-03", 365.0)],
    "reviews_monthly": [
        ("2017-01", 3.0),
        ("2017-03", None),
        ("2017-05", 2.0),
        ("NaT", 4.0),
    ],
}
ROW_COUNTS = dict(zip(RESULT_TABLES, [2, 2, 4, 7, 4, 2, 2, 4]))


def write_exports(folder, **overrides):
    folder.mkdir()
    for name, text in {**EXPORTS, **overrides}.items():
        if text is not None:
            (folder / f"{name}.csv").write_text(text)
    return str(folder)


def assert_outputs_complete(spark, output_folder, database):
    for name, count in ROW_COUNTS.items():
        assert spark.table(f"{database}.{name}").count() == count
        assert len(read_csv_parts(output_folder / "csv" / name)) == count
    for name, expected in METRICS.items():
        csv_rows = read_csv_parts(output_folder / "csv" / name)
        assert [
            (label, float(value) if value else None) for label, value in csv_rows
        ] == expected


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("etl") / "exports")


@pytest.fixture(scope="module")
def sources(spark, exports):
    return read_csv_sources(spark, exports)


def test_transform_produces_expected_results(sources):
    results = transform(sources)
    assert {name: rows(results[name]) for name in METRIC_TABLES} == METRICS
    assert sorted(rows(results["dim_customers"])) == [
        ("c1", "recife", "PE"),
        ("c2", "belem", "PA"),
    ]
    assert results["fact_order_items"].columns == [
        *[
            "order_id",
            "product_id",
            "price",
            "freight_value",
            "gift note",
            "item_total",
        ],
        *["customer_id", PURCHASED_AT, DELIVERED_AT, "customer_city", "customer_state"],
        *["product_category_name", ENGLISH_CATEGORY, "year_month"],
    ]


@pytest.mark.parametrize(
    ("table", "column", "omitted", "leader"),
    [
        ("order_items", "freight_value", [], ("books", 107)),
        ("category_translation", ENGLISH_CATEGORY, [], ("livros", 117.5)),
        ("order_headers", DELIVERED_AT, ["delivery_metrics"], ("books", 117.5)),
        (
            "order_headers",
            PURCHASED_AT,
            {*METRIC_TABLES} - {"top_categories"},
            ("books", 117.5),
        ),
    ],
)
def test_transform_handles_missing_optional_column(
    sources, table, column, omitted, leader
):
    results = transform({**sources, table: sources[table].drop(column)})
    assert list(results) == [name for name in RESULT_TABLES if name not in omitted]
    assert column not in results["fact_order_items"].columns
    assert rows(results["top_categories"])[0] == leader


def test_extra_columns_remain_strings_unless_types_are_inferred(
    spark, exports, sources
):
    inferred_sources = read_csv_sources(spark, exports, infer_others=True)
    changed_types = {
        column: dtype
        for name, df in inferred_sources.items()
        for column, dtype in set(df.dtypes) - set(sources[name].dtypes)
    }
    assert changed_types == {"amount": "double", "zip": "bigint"}


def test_top_categories_breaks_ties_by_name_ascending(spark):
    revenues = [(name, Decimal(1 if name in "aB" else 2)) for name in "aBcdefghijk"]
    fact_df = spark.createDataFrame(
        revenues, f"{ENGLISH_CATEGORY} string, item_total decimal(18,2)"
    )
    assert (
        "".join(name for name, _ in rows(metrics.top_categories(fact_df)))
        == "cdefghijkB"
    )


def test_cli_runs_etl_and_writes_report(spark, exports, tmp_path, capsys):
    database = generate_database_name()
    assert main(["etl", exports, str(tmp_path), "--database", database]) == 0
    assert "total_revenue" in capsys.readouterr().out
    assert_outputs_complete(spark, tmp_path, database)

    report_rows = read_csv_parts(tmp_path / "report")
    report = {
        (table, metric): display_value
        for _, table, metric, _, display_value in report_rows
    }
    assert len(report) == 38
    assert report["monthly_revenue", "total_revenue"] == "271.50"
    assert report["top_categories", "top_category"] == "books"
    assert report["delivery_metrics", "mean_delivery_days"] == "183.0"
    null_counts = {
        table: int(n)
        for (table, metric), n in report.items()
        if metric == "missing_values"
    }
    null_counts = {table: count for table, count in null_counts.items() if count}
    assert null_counts == {
        "order_headers": 3,
        "products": 1,
        "order_items": 9,
        "order_reviews": 2,
    }


def test_cli_lists_queries_and_runs_query_on_csv(spark, exports, tmp_path, capsys):
    assert main(["list"]) == 0
    assert queries.top_categories.__doc__ in capsys.readouterr().out
    assert (
        main(["run", "top_categories", exports, f"--output={tmp_path}", "--format=csv"])
        == 0
    )
    assert read_csv_parts(tmp_path) == [["books", "117.5"], ["games", "55.0"]]


def test_all_missing_sources_and_columns_are_reported_before_any_write(spark, tmp_path):
    folder = write_exports(
        tmp_path / "in", geoloc=None, order_items="order_id,product_id\no1,p1\n"
    )
    with pytest.raises(
        SourceError, match="'geoloc' is missing.*'order_items' lacks.*'price'"
    ):
        run_etl(spark, folder, str(tmp_path / "out"))
    assert main(["etl", folder, str(tmp_path / "out")]) == 1
    assert not (tmp_path / "out").exists()


def test_rerun_recovers_from_interrupted_run(spark, exports, tmp_path):
    database = generate_database_name()
    output = tmp_path / "out"
    old_exports = write_exports(
        tmp_path / "older", orders="\n".join(EXPORTS["orders"].splitlines()[:2])
    )
    run_etl(spark, old_exports, str(output), database)
    stale_report = read_csv_parts(output / "report")

    for fail_at in [("table", "fact_order_items"), ("csv", "dim_sellers")]:

        def inject_failure(*completed_write, fail_at=fail_at):
            if completed_write == fail_at:
                raise InterruptedError

        with pytest.raises(InterruptedError):
            run_etl(spark, exports, str(output), database, on_stored=inject_failure)
        assert read_csv_parts(output / "report") == stale_report

    # Simulate a new application, whose catalog has no entries for the existing output files.
    database = generate_database_name()
    run_etl(spark, exports, str(output), database)
    assert_outputs_complete(spark, output, database)
    assert read_csv_parts(output / "report") != stale_report


def test_stale_result_is_cleared_when_it_cannot_be_rebuilt(spark, exports, tmp_path):
    database = generate_database_name()
    output = tmp_path / "out"
    run_etl(spark, exports, str(output), database)
    orders_without_delivery = f"order_id,customer_id,{PURCHASED_AT}\no1,c1,2017-01-01\n"
    result = run_etl(
        spark,
        write_exports(tmp_path / "in", orders=orders_without_delivery),
        str(output),
        database,
    )
    assert "delivery_metrics" not in result.tables
    assert spark.table(f"{database}.delivery_metrics").count() == 0
    assert read_csv_parts(output / "csv" / "delivery_metrics") == []


def test_bad_records_are_quarantined_or_fail_the_job(spark, exports, tmp_path):
    bad_records = {
        "order_items": ['8,o1,p1,"1,299.00",1.00,', "9,o1,p1,1.00,1.00,,"],
        "order_reviews": ['6,o1,4.5,"two\nlines"'],
    }
    malformed_exports = {
        name: EXPORTS[name] + "\n  \n".join(records)
        for name, records in bad_records.items()
    }
    folder = write_exports(tmp_path / "in", **malformed_exports)
    output = tmp_path / "out"
    database = "spoiled"
    result = run_etl(spark, folder, str(output), database)
    assert_outputs_complete(spark, output, database)
    assert_same_rows(
        result.quarantine,
        [
            ("order_items", "bad_number", bad_records["order_items"][0]),
            ("order_items", "too_many_fields", bad_records["order_items"][1]),
            ("order_reviews", "bad_number", bad_records["order_reviews"][0]),
        ],
    )
    review_counts_df = (
        result.exports.counts().filter("source = 'order_reviews'").drop("source")
    )
    assert dict(rows(review_counts_df)) == {
        "loaded": 6,
        "bad_number": 1,
        "too_many_fields": 0,
    }

    paths_before = sorted(output.rglob("*"))
    with pytest.raises(SourceError, match="'order_items'.*'order_reviews'"):
        run_etl(spark, folder, str(output), database, bad_records="fail")
    assert sorted(output.rglob("*")) == paths_before
    assert (
        rows(
            run_etl(
                spark, exports, str(output), database, bad_records="fail"
            ).quarantine
        )
        == []
    )


def test_date_format_changes_order_month_in_stored_results(spark, tmp_path):
    orders = EXPORTS["orders"].replace("junk", " 01/04/2017 ")
    folder = write_exports(tmp_path / "in", orders=orders)
    before_path, after_path, result_path = (
        str(tmp_path / name) for name in ("before", "after", "answer")
    )
    run_etl(spark, folder, before_path, generate_database_name())
    assert (
        main(
            [
                "etl",
                folder,
                after_path,
                "--database=day_first",
                "--date-format=DD/MM/YYYY",
            ]
        )
        == 0
    )
    assert_same_rows(
        compare_runs(spark, before_path, after_path),
        [
            ("fact_order_items", "o6", "changed", 1, 1, f"{PURCHASED_AT},year_month"),
            ("monthly_revenue", "2017-04", "changed", 1, 1, "revenue"),
            ("monthly_revenue", "NaT", "removed", 1, 0, None),
        ],
    )

    april_revenue_sql = (
        "SELECT revenue FROM monthly_revenue WHERE year_month = '2017-04'"
    )
    register_result_tables(spark, before_path)
    assert rows(spark.sql(april_revenue_sql)) == [(44,)]
    assert (
        main(
            [
                "sql",
                after_path,
                april_revenue_sql,
                f"--output={result_path}",
                "--format=csv",
            ]
        )
        == 0
    )
    assert read_csv_parts(tmp_path / "answer") == [["51.50"]]
    (tmp_path / "after" / "tables" / "dim_sellers" / "_SUCCESS").unlink()
    with pytest.raises(SourceError, match="dim_sellers"):
        register_result_tables(spark, after_path)


def test_tables_are_compared_as_multisets_with_tolerance_for_means(spark):
    before = (
        "VALUES ('swap', 1, 'a'), ('swap', 2, 'b'), (NULL, 1, NULL), ('twice', 1, 'a')"
    )
    after = """VALUES ('swap', 1, 'b'), ('swap', 2, 'a'), (NULL, 1, ''), ('twice', 1, 'a'),
        ('twice', 1, 'a'), ('new', 1, 'a')"""
    assert_same_rows(
        compare_tables(spark.sql(before), spark.sql(after)),
        [
            ("swap", "changed", 2, 2, ""),
            (None, "changed", 1, 1, "col3"),
            ("twice", "changed", 1, 2, None),
            ("new", "added", 0, 1, None),
        ],
    )
    before, after = (
        spark.createDataFrame(
            zip("abcd", means), "year_month string, avg_review_score double"
        )
        for means in ([1.0, 1.0, None, None], [1.0000009, 1.0000011, None, 0.0])
    )
    assert_same_rows(
        compare_tables(before, after).select("key_value"), [("b",), ("d",)]
    )


def test_caching_store_rebuilds_only_results_affected_by_missing_column(sources):
    store = CachingStore()
    first_run = transform(sources, store)
    items_df = sources["order_items"].drop("freight_value")
    second_run = transform({**sources, "order_items": items_df}, store)
    reused_tables = {
        name
        for name in first_run
        if first_run[name].inputFiles() == second_run[name].inputFiles()
    }
    assert reused_tables >= {"dim_customers", "dim_sellers", "dim_products"}
    assert_same_rows(first_run["top_categories"], METRICS["top_categories"])
    assert_same_rows(second_run["top_categories"], [("books", 107), ("games", 50)])
