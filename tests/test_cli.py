"""Tests for the CLI commands, run in-process on the shared Spark session."""

import json

import pytest

from tests.support import (
    assert_same_table,
    make_csv_text,
    get_file_mtimes,
    run_sql,
    collect_tuples,
    make_zip,
)
from txlens import catalog, cli
from txlens.definitions import sql_definition
from txlens.incremental.merge import merged_silver
from txlens.incremental.sale_versions import stored_versions
from txlens.streaming.windows import QualityWindows


@pytest.fixture
def txlens(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a CLI runner that expands `{tmp}`, `{data}` and table aliases to paths."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    tables = {
        "raw": "bronze_transactions",
        "landed": "bronze_deliveries",
        "feed": "transaction_feed",
        "history": "silver_history",
    }
    paths = {alias: f"{awkward_dir}/{name}.parquet" for alias, name in tables.items()}
    paths.update(tmp=tmp_path, data=awkward_dir)
    return lambda command: cli.main([arg.format(**paths) for arg in command.split()])


def test_builds_gold_from_zipped_export(spark, txlens, tmp_path):
    text = make_csv_text(
        {}, {"transaction_type": "scam"}, {"timestamp": "7", "amount": "3"}
    )
    (tmp_path / "day.zip").write_bytes(make_zip({"day.csv": text}))
    source_args = "--kind csv --input {tmp}/day.csv --archive {tmp}/day.zip"
    assert (
        txlens(
            f"build {source_args} --output {{tmp}}/lake --place report {{tmp}}/report.json"
        )
        == 0
    )
    assert (
        json.loads((tmp_path / "report.json").read_text())["duplicatas_removidas"] == 1
    )
    top_receivers = spark.read.parquet(
        str(tmp_path / "lake" / "gold" / "top_receivers")
    )
    assert collect_tuples(top_receivers, "receiving_address", "amount") == [
        ("shop", 3.0)
    ]


def test_failed_gate_exits_with_error_after_saving_report(txlens, tmp_path, caplog):
    assert txlens("silver --input {raw} --output {tmp}/silver") == 0
    gate_command = "gate --input {raw} --silver {tmp}/silver --report {tmp}/report.json"
    assert txlens(f"{gate_command} --minimum 99.9") == 1
    conformity_pct = json.loads((tmp_path / "report.json").read_text())[
        "pct_conformidade_geral"
    ]
    assert f"{conformity_pct:.2f}%; the gate requires 99.90%" in caplog.text
    assert txlens(gate_command) == 0


@pytest.mark.parametrize(
    "line",
    [
        "query read_dataset --data {data} --output {tmp}/out",
        "silver --kind deliveries --input {landed} --output {tmp}/out",
        "build --input {raw} --output {tmp}/out --stage top_receivers",
        "load-recallable --input {raw} --output {tmp}/out",
    ],
)
def test_invalid_commands_exit_with_error_and_write_nothing(txlens, tmp_path, line):
    assert txlens(line) == 1
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("output", ["{tmp}/lake/silver", "file://{tmp}/lake/"])
def test_command_refuses_to_overwrite_its_input(txlens, tmp_path, output):
    assert txlens("silver --input {raw} --output {tmp}/lake/silver") == 0
    mtimes_before = get_file_mtimes(tmp_path)
    assert txlens(f"regional-risk --silver {{tmp}}/lake/silver --output {output}") == 1
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    "line",
    [
        "build --output {tmp}/lake",
        "build --output {tmp}/elsewhere --place top_receivers {tmp}/lake",
        "silver --kind files --output {tmp}/elsewhere --rejected {tmp}/lake/silver",
        "load-deliveries --kind files --output {tmp}/lake",
    ],
)
def test_no_stage_overwrites_raw_input(txlens, tmp_path, caplog, line):
    (tmp_path / "lake" / "silver" / "raw").mkdir(parents=True)
    (tmp_path / "lake" / "silver" / "raw" / "day.csv").write_text(make_csv_text({}))
    mtimes_before = get_file_mtimes(tmp_path)
    assert txlens(line + " --input {tmp}/lake/silver/raw") == 1
    assert get_file_mtimes(tmp_path) == mtimes_before and "would destroy" in caplog.text


def test_merge_command_is_idempotent(spark, txlens, tmp_path):
    command = "merge --history {history} --input {feed} --output {tmp}/silver"
    assert txlens(command) == 0
    first_run_df = merged_silver(spark, f"{tmp_path}/silver").read()
    assert txlens(command) == 0
    assert_same_table(merged_silver(spark, f"{tmp_path}/silver").read(), first_run_df)


def test_list_command_describes_every_query(txlens, capsys):
    assert txlens("list") == 0
    listing = capsys.readouterr().out
    for name, query in catalog.named_queries().items():
        assert f"{name}\n    {query.__doc__.splitlines()[0]}" in listing


@pytest.mark.parametrize(
    ("line", "table", "definition"),
    [
        ("regional-risk --silver {history}", "", "regional_risk"),
        ("top-receivers --silver {history}", "", "top_receivers"),
        ("publish --silver {history} --name by_command", "", "named_silver_publish"),
        ("refresh-regional-risk --input {feed}", "gold", "regional_risk_incremental"),
        ("query region_hops --data {data}", "", "region_hops"),
    ],
)
def test_command_output_matches_sql_definition(
    spark, txlens, awkward_dir, tmp_path, line, table, definition
):
    assert txlens(line + " --output {tmp}/out") == 0
    expected = run_sql(sql_definition(definition), awkward_dir)
    output_df = spark.read.parquet(str(tmp_path / "out" / table))
    assert_same_table(output_df.select(expected.column_names), expected)


def test_scoring_saves_assessment_of_all_scored_rows(spark, txlens, tmp_path):
    assert txlens("train novelty --silver {history} --model {tmp}/m") == 0
    output_args = "--output {tmp}/scores --assessment {tmp}/reasons.json"
    assert txlens(f"score novelty --input {{raw}} --model {{tmp}}/m {output_args}") == 0
    reasons = json.loads((tmp_path / "reasons.json").read_text())
    scored_count = spark.read.parquet(str(tmp_path / "scores")).count()
    assert sum(reason["rows"] for reason in reasons) == scored_count > 0


def test_keyed_tables_can_be_read_and_exported(spark, txlens, awkward_dir, tmp_path):
    assert txlens("merge --history {history} --input {feed} --output {tmp}/silver") == 0
    assert (
        txlens("sale-versions --history {history} --input {feed} --output {tmp}/sales")
        == 0
    )
    assert (
        txlens("stream quality --input {feed} --output {tmp}/hours --files-per-batch 2")
        == 0
    )
    tables = {
        "silver_merge": merged_silver(spark, f"{tmp_path}/silver")
        .read()
        .drop("merge_number"),
        "latest_sale_versions": stored_versions(spark, f"{tmp_path}/sales"),
        "stream_quality_windows": QualityWindows(spark, f"{tmp_path}/hours").result(),
    }
    for definition, df in tables.items():
        assert_same_table(df, run_sql(sql_definition(definition), awkward_dir))

    exports = {
        "latest_sale_versions": "sale-versions --root {tmp}/sales",
        "stream_quality_windows": "quality --root {tmp}/hours",
    }
    for definition, source_args in exports.items():
        assert txlens(f"export {source_args} --output {{tmp}}/plain") == 0
        assert_same_table(
            spark.read.parquet(str(tmp_path / "plain")), tables[definition]
        )


@pytest.mark.parametrize(
    ("lines", "table"),
    [
        (["load-deliveries --input {landed}"], "silver"),
        (["quarantine --silver {history}"], ""),
        (
            [
                "publish --silver {history} --name t --output {tmp}/out",
                "backfill --input {raw}",
            ],
            "",
        ),
        (["investigate --silver {history}"], "alerts"),
        (["star --silver {history} --load 1"], "facts/1"),
        (
            [
                "load-recallable --kind deliveries --input {landed} --rejected {tmp}/rejected"
                " --output {tmp}/sourced",
                "recall --root {tmp}/sourced --delivery 1 2 3",
                "export load-recallable --root {tmp}/sourced",
            ],
            "",
        ),
        (
            [
                "expire --history {history} --watchlist {data}/address_watchlist.parquet"
                " --cutoff 2025-03-07 --output {tmp}/live --cold {tmp}/cold",
                "export expire --root {tmp}/live",
            ],
            "",
        ),
        (["segments --train --silver {history} --model {tmp}/m"], ""),
        (
            [
                "train fraud --silver {history} --model {tmp}/m",
                "score fraud --input {raw} --model {tmp}/m --assessment {tmp}/fraud.json",
            ],
            "",
        ),
    ],
)
def test_remaining_commands_write_non_empty_output(
    spark, txlens, tmp_path, lines, table
):
    *setup_commands, final_command = lines
    assert not any(
        txlens(command)
        for command in [*setup_commands, final_command + " --output {tmp}/out"]
    )
    assert not spark.read.parquet(str(tmp_path / "out" / table)).isEmpty()
