"""Tests for the side outputs and rerun behaviour of file loaders, dictionary builds and backfills.

All names and card numbers are synthetic.
"""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    make_input_df,
    collect_tuples,
)
from watchglass import cli
from watchglass.jobs import backfill, dictionaries, loaders
from watchglass.plans import risk_sql
from watchglass.sources.lines import read_lines
from watchglass.sources.tables import read_terms, table_path


def lines(spark, table_name: str, files: dict[str, list[str]], **extra_fields):
    return make_input_df(
        spark,
        table_name,
        [
            {"file_name": name, "line_text": text, **extra_fields}
            for name in files
            for text in files[name]
        ],
    )


def read_text_lines(directory, pattern: str) -> list[str]:
    return [
        line
        for path in sorted(directory.glob(pattern))
        for line in path.read_text().splitlines()
    ]


def test_line_ids_follow_file_order_across_splits(spark, tmp_path, configure):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    files = {"a.txt": [f"é{i}" * (i % 4) for i in range(200)], "b.txt": ["last"]}
    for name, content in files.items():
        (tmp_path / name).write_text("\n".join(content) + "\n")
    lines_df = (
        read_lines(spark, str(tmp_path), first_id=10)
        .orderBy("line_id")
        .select("line_id", "line_text")
    )
    assert collect_tuples(lines_df) == list(
        enumerate(files["a.txt"] + files["b.txt"], 10)
    )


def test_card_files_are_masked_ordered_and_published_once(spark, tmp_path):
    card_lines = [
        "header",
        "late|0000111122223333|2025-03-02 00:00:00|fuel|1e1| acme  ltd|||1|surplus",
        "early|123|2025-03-01 00:00:00|fuel|-0.5||1|2|true",
        "short|0000111122223333|2025-03-01 00:00:00|fuel|1|m|1|2||",
        "time|0000111122223333|2025-02-30 00:00:00|fuel|1|m|1|2|0",
        "amount|0000111122223333|2025-03-01 00:00:00|fuel| 1|m|1|2|0",
    ]
    result = loaders.ingest_card_files(
        spark, lines(spark, "card_lines", {"a": card_lines}), str(tmp_path)
    )
    assert result.figures == {"published": 2, "rejected": 3}

    result = loaders.ingest_card_files(
        spark,
        lines(spark, "card_lines", {"a": card_lines, "b": card_lines[:2]}),
        str(tmp_path),
    )
    assert result.figures == {"published": 1, "rejected": 0}
    assert_same_rows(
        result.rejected,
        [("a", 4, "too few fields"), ("a", 5, "bad time"), ("a", 6, "bad amount")],
    )
    published = read_text_lines(tmp_path, "financial-transactions/*/batch=*/part-*")
    assert [
        (m["key"], m["value"]["card_number_hash"]) for m in map(json.loads, published)
    ] == [
        ("early", "****"),
        *[("late", "XXXX-XXXX-XXXX-3333")] * 2,
    ]
    assert "1111" not in "".join(published)


def test_new_records_are_decoded_despite_reused_file_names_and_line_numbers(
    spark, tmp_path
):
    def ingest_file(file_name: str, *transaction_ids: str) -> int:
        rows = [
            f"{transaction_id}|0000111122223333|2025-03-01 00:00:00|fuel|1|m|1|2|0"
            for transaction_id in transaction_ids
        ]
        (tmp_path / file_name).write_text("\n".join(["header", *rows]))
        args = [
            "--card-lines",
            str(tmp_path / file_name),
            "--out",
            str(tmp_path / "intake"),
        ]
        return cli.main(["ingest-card-files", *args]).figures["published"]

    assert [
        ingest_file("a", "t1", "t2"),
        ingest_file("b", "t3", "t4"),
        ingest_file("a", "t5"),
        ingest_file("a", "t5"),
    ] == [2, 2, 1, 0]
    source_args = [
        "--messages",
        f"topic:{tmp_path}/intake/financial-transactions",
        "--until",
        "caught-up",
    ]
    decoded_df = cli.main(
        ["decode-transactions", *source_args, "--out", str(tmp_path / "decoded")]
    ).rows
    assert sorted(row.transaction_id for row in decoded_df.collect()) == [
        "t1",
        "t2",
        "t3",
        "t4",
        "t5",
    ]


def test_modified_file_with_same_name_is_published(spark, tmp_path):
    for content, expected_count in (
        (["id", "1"], 1),
        (["id", "2", "2"], 2),
        (["id", "1"], 0),
    ):
        result = loaders.publish_sanctions_files(
            spark, lines(spark, "sanction_lines", {"a": content}), str(tmp_path)
        )
        assert result.figures == {"published": expected_count}
    assert result.rows.select("msg_id").distinct().count() == 3


def test_complaint_files_are_parsed_with_per_file_headers(spark, tmp_path):
    files = {
        "a": [
            "date,kind,issue_type,company,complaint_id,company",
            '2025-03-01,Loan,Fee,"A, Inc",1,other',
            "",
            "2025-3-1,,,A,2",
        ],
        "b": ['issue_type, "complaint_id",company,date', "Fee,,,2025-03-02", "Fee,3"],
    }
    validated = loaders.ingest_complaint_files(
        spark, lines(spark, "complaint_lines", files), str(tmp_path)
    )
    assert_same_rows(
        validated.rows.select("complaint_id", "company", "issue_category"),
        [("1", "A, INCORPORATED", "Loan"), ("", "", "")],
    )
    assert_same_rows(
        validated.rejected,
        [("a", 3, "no company"), ("a", 4, "bad date"), ("b", 7, "no date")],
    )

    for expected_count in (5, 0):
        unvalidated = loaders.publish_complaint_files(
            spark, lines(spark, "complaint_lines", files), str(tmp_path)
        )
        assert unvalidated.figures == {"published": expected_count}
    messages = {row.line_id: row for row in unvalidated.rows.collect()}
    assert (
        len(messages),
        messages[2].value["company"],
        messages[3].key,
        messages[3].value,
    ) == (5, "OTHER", None, {"date": ""})


def test_cli_builds_and_loads_sanctions_dictionary(spark, tmp_path):
    (tmp_path / "fcdo.csv").write_text(
        "TOWN,NAME,ENTITY_TYPE\nx,Acme Ltd.,Bank\nshort\nx,Björn,Cargo ship\n"
    )
    (tmp_path / "ukch.csv").write_text("NAME,DIRECTOR_ID\nACME LIMITED,7\nNo Id\n")
    output_args = ["--out", str(tmp_path / "out")]
    sanctions_lists = [f"FCDO={tmp_path}/fcdo.csv", f"UKCH={tmp_path}/ukch.csv"]
    result = cli.main(
        [
            "build-sanctions-dictionary",
            "--sanction-lines",
            *sanctions_lists,
            *output_args,
        ]
    )
    assert result.figures == {"entries": 3, "rejected": 2, "unique_entries": 2}
    output_lines = sorted(
        read_text_lines(tmp_path, "out/sanctions_dictionary/*/part-*")
    )
    assert output_lines == ["ACME LIMITED|INDIVIDUAL|UKCH-7", "Björn|VESSEL|FCDO-1"]

    cli.main(
        [
            "load-dictionary",
            "--dictionary-lines",
            f"pipe={tmp_path}/out/sanctions_dictionary",
            *output_args,
        ]
    )
    terms_df = read_terms(spark, str(tmp_path / "out" / "dictionary")).select(
        "term_key", "entity_type"
    )
    assert_same_rows(terms_df, [("acme limited", "INDIVIDUAL"), ("björn", "VESSEL")])


def test_rerun_overwrites_sanctions_dictionary(spark, tmp_path):
    for name in ("Delisted", "Listed"):
        input_df = lines(
            spark, "sanction_lines", {"a": ["NAME", name]}, list_code="FCDO"
        )
        result = dictionaries.build_sanctions_dictionary(spark, input_df, str(tmp_path))
    assert collect_tuples(result.rows.select("entity_name")) == [("Listed",)]
    dictionary_df = read_lines(spark, str(tmp_path / "sanctions_dictionary"))
    assert collect_tuples(dictionary_df.select("line_text")) == [
        ("Listed|GENERIC|FCDO-0",)
    ]


def test_csv_dictionary_supports_custom_column_positions(spark, tmp_path):
    input_df = lines(
        spark,
        "dictionary_lines",
        {"a": ["type,n,name", 'PEP,7,"Roe, Jo"', "PEP,7"]},
        layout="csv",
    )
    result = dictionaries.load_dictionary(
        spark, input_df, str(tmp_path), term_column=2, type_column=0, frequency_column=1
    )
    assert collect_tuples(result.rows.select("term", "entity_type", "frequency")) == [
        ("Roe, Jo", "PEP", 7)
    ]
    assert result.figures == {"loaded_lines": 1, "skipped_lines": 2, "terms": 1}


def test_new_terms_are_appended_once(spark, tmp_path):
    dictionary_path, updates_path, output_dir = (
        str(tmp_path / name) for name in ("terms", "updates", "out")
    )
    make_input_df(
        spark, "watch_terms", [{"term": "Known", "entity_type": "PEP", "frequency": 5}]
    ).write.parquet(dictionary_path)
    for aliases in ([" new ", "", None], ["NEW", "newer"]):
        entity_update = {
            "entity_name": "KNOWN",
            "entity_type": "SANCTIONED_ENTITY",
            "aliases": aliases,
        }
        make_input_df(spark, "entity_updates", [entity_update]).write.mode(
            "append"
        ).parquet(updates_path)
        assert (
            dictionaries.extend_dictionary(
                spark, dictionary_path, updates_path, output_dir
            ).figures["appended"]
            == 1
        )
    assert read_text_lines(tmp_path, "out/added_terms/*/part-*") == [
        "new\tSANCTIONED_ENTITY",
        "newer\tSANCTIONED_ENTITY",
    ]


def test_archive_is_partitioned_by_day_sorted_by_event_time_and_idempotent(
    spark, tmp_path
):
    payments_path = table_path(data_dir("sf0.001"), "payments")
    first_run, second_run = (
        backfill.archive_payments(spark, payments_path, str(tmp_path)) for _ in range(2)
    )
    assert (
        first_run.figures["archived"],
        second_run.figures["archived"],
        second_run.rows.count(),
    ) == (1000, 0, 1000)
    assert (
        first_run.figures["timed_by_arrival"]
        == second_run.rows.where("time_source = 'ingest_time'").count()
        > 0
    )
    for path in tmp_path.glob("payments/dt=*/part-*"):
        columns = pq.ParquetFile(path).read().to_pydict()
        assert (
            columns["event_ms"] == sorted(columns["event_ms"])
            and "description" in columns
        )
        assert {
            "dt=" + text[:10].replace("-", "") for text in columns["event_text"]
        } == {path.parent.name}


def test_restated_scores_match_full_recompute(spark, tmp_path):
    dataset_dir = data_dir("sf0.01")
    paths = (
        table_path(dataset_dir, "mentions"),
        table_path(dataset_dir, "entity_updates"),
        str(tmp_path),
    )
    scored_days = backfill.score_days(spark, *paths).figures["scored_days"]
    first_run, second_run = (backfill.restate_scores(spark, *paths) for _ in range(2))
    assert (
        0 < first_run.figures["restated_days"] < scored_days / 10
        and second_run.figures["restated_days"] == 0
    )
    assert_matches_sql(
        second_run.rows.drop("late_count", "first_score", "first_level"),
        risk_sql.ENTITY_RISK_SCORES,
        dataset_dir,
    )


def test_backfill_resumes_after_interruption_between_stages(
    spark, tmp_path, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    dataset_dir = data_dir("sf0.001")
    input_paths = [
        table_path(dataset_dir, name)
        for name in ("payments", "complaints", "watch_terms", "entity_updates")
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "anomalies", interrupt)
        backfill.backfill_alerts(spark, *input_paths, str(tmp_path))
    resumed_run, repeated_run = (
        backfill.backfill_alerts(spark, *input_paths, str(tmp_path)) for _ in range(2)
    )
    assert (list(resumed_run.figures), repeated_run.figures) == (["alerts"], {})
    assert_matches_sql(repeated_run.rows, risk_sql.BACKFILLED_ALERTS, dataset_dir)
    with pytest.raises(ValueError, match="other input"):
        backfill.backfill_alerts(
            spark,
            table_path(data_dir("sf0.01"), "payments"),
            *input_paths[1:],
            str(tmp_path),
        )


def test_cli_runs_streaming_jobs_and_reports(spark, tmp_path):
    dataset_dir = data_dir("sf0.001")
    output_args = ["--out", str(tmp_path)]
    source_args = ["--messages", table_path(dataset_dir, "bus_messages")]
    start_args = ["--mode", "timestamp", "--timestamp", "2025-03-10 00:00:00"]
    assert (
        0
        < cli.main(
            [
                "receive-messages",
                *source_args,
                *output_args,
                *start_args,
                "--until",
                "caught-up",
            ]
        ).figures["received"]
        < 120
    )
    report = cli.main(
        [
            "report",
            "--query",
            "dictionary.dictionary_type_totals",
            "--data-dir",
            dataset_dir,
            *output_args,
        ]
    )
    assert report.figures == {"rows": 14}
    with pytest.raises(SystemExit):
        cli.main(
            ["receive-messages", *source_args, *output_args, "--mode", "timestamp"]
        )

    defaults = cli.build_parser().parse_args(
        ["receive-messages", *source_args, *output_args]
    )
    assert (
        defaults.mode,
        defaults.trigger_seconds,
        defaults.retries,
        defaults.retry_seconds,
    ) == ("committed", 120, 3, 20)
