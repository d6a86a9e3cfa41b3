from __future__ import annotations

import shlex

import pytest

from starloom.cli import build_parser, main
from starloom.sinks.database import embedded_database
from tests.support import data_dir, values


@pytest.fixture
def starloom(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout without spaces."""
    (tmp_path / "in").mkdir()
    sales_csv = "customer_email,sale_date,sale_total_price\na,1/2/2024,1.005\nb,1/2/2024,2\nA,,\n"
    (tmp_path / "in" / "MOCK_DATA.csv").write_text(sales_csv)

    def run(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_end_to_end_from_csv_through_topic_to_all_sinks(spark, starloom):
    assert "|dim_store|phone|7|false|20|0|" in starloom("create --star @/star")
    counts = starloom("run --csv-dir @/in --topic @/topic --star @/star")
    assert "|dim_customer|2|" in counts and "|fact_sales|0|" in counts
    report = starloom("publish --csv-dir @/in --topic @/topic --state @/star")
    assert "|total|NULL|3|3|0|" in report
    assert "|A|" in starloom(
        "sql --star @/star 'SELECT min(email) FROM star.dim_customer'"
    )

    star_summary = starloom("consume --topic @/topic --star @/star --with-facts")
    assert "|fact_sales|3|0|3.01|" in star_summary
    assert starloom("load --csv-dir @/in --star @/direct") == star_summary
    assert starloom("verify --star @/direct") == star_summary
    assert "/direct/dim_customer/v000001/load=" in starloom("compact --star @/direct")
    assert "|total|NULL|NULL|NULL|2|0|3.01|2|" in starloom(
        "query revenue_calendar_rollup --data-dir @/direct"
    )
    assert "customer" not in starloom("query reconcile_registry --data-dir @/star")
    assert "|||3|3.01|" in starloom(
        "follow country-revenue --topic @/topic --state @/live --lookup-in @/star"
    )
    with embedded_database(spark) as database:
        counts = starloom(
            f"consume-jdbc --topic @/topic --state @/db --jdbc-url {database.url}"
        )
        copy_summary = starloom(
            f"copy-jdbc --star @/star --state @/db --jdbc-url {database.url}"
        )
    assert "|dim_customer|2|" in counts and "|fact_sales|3|0|3.01|" in copy_summary


def test_query_writes_result_to_parquet(spark, starloom, tmp_path):
    starloom(
        f"query dimension_counts --data-dir {data_dir('sf0.001')} --output @/counts"
    )
    assert len(values(spark.read.parquet(f"{tmp_path}/counts"))) == 5


def test_missing_star_schema_exits_with_clear_error(starloom):
    with pytest.raises(SystemExit, match="there is no table at"):
        starloom("verify --star @/nowhere")


def test_csv_dir_and_topic_default_to_environment_variables(monkeypatch):
    for name, value in {
        "CSV_DATA_DIR": "in",
        "KAFKA_BROKER": "b:1",
        "KAFKA_TOPIC": "t",
    }.items():
        monkeypatch.setenv(name, value)
    args = build_parser().parse_args(["publish", "--state", "state"])
    assert (args.csv_dir, args.topic) == ("in", "kafka://b:1/t")
