"""Tests for table storage, exports, input readers and the shared scratch directory."""

import csv
import json
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, lit

from cardsift.operators.evaluation import outcome_totals
from cardsift.operators.rows import build_range_filter
from cardsift.plans import evaluation, features, ingestion, labels, scoring
from cardsift.plans.classification import classify_with_rules
from cardsift.plans.profiles import build_customer_profiles
from cardsift.sources.delivered_files import read_delivered_files
from cardsift.sources.exports import publish, read_published
from cardsift.sources.inputs import read_input
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import SchemaError
from cardsift.sources.scratch import materialize, get_scratch_folder
from cardsift.sources.tables import KeyedTable, Table, open_table
from tests.awkward import HEADER, TIMESTAMPS
from tests.support import (
    actions,
    payment,
    collect_sorted_rows,
    settings,
    stop_before_commit,
    write_tables,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    "a,b",
    '"',
    'say "hi"',
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "#",
    "é😀",
    "null",
]


def read_csv_files(folder) -> list[list[list[str]]]:
    return [
        list(csv.reader(path.open(newline=""))) for path in Path(folder).rglob("*.csv")
    ]


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert collect_sorted_rows(open_table(spark, str(tmp_path)).read()) == [
        (0,),
        (10,),
        (11,),
        (12,),
    ]
    assert collect_sorted_rows(snapshot_df) == [(0,), (1,), (2,)]
    assert len(table.unused_folders()) == 1


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        Table(spark, str(tmp_path)).replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('broken'), id) AS id")
        )
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(0,), (1,), (2,)]


def test_append_rejects_concurrent_writer_and_schema_mismatch(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(Exception, match="already exists"):
        second_writer.append(spark.range(5))
    with pytest.raises(ValueError, match="holds"):
        first_writer.append(spark.range(1).toDF("other"))
    assert Table(spark, str(tmp_path)).read().count() == 1


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS", 3)
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = {}
    for step, keys in enumerate([(1, 2, None), (2, 3), (3, None), (1,), (4, 2)]):
        updates = {key: None if step == 3 else f"step {step}" for key in keys}
        table.upsert(
            spark.createDataFrame(list(updates.items()), "key int, value string")
        )
        expected |= updates
        actual = open_table(spark, str(tmp_path)).read().collect()
        assert (
            dict(actual) == expected
            and len(actual) == len(expected)
            and len(table.folders) <= 3
        )


def test_appends_are_compacted_without_rewriting_compacted_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 2)
    first_folders = []
    for batch_id in range(7):
        table = Table(spark, str(tmp_path))
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch=batch_id
        )
        table.merge_appends()
        first_folders.append(table.folders[0])
    table = Table(spark, str(tmp_path))
    assert collect_sorted_rows(table.read()) == [(batch_id,) for batch_id in range(7)]
    assert (len(table.folders), table.notes["batch"], len(set(first_folders))) == (
        3,
        6,
        2,
    )


def test_small_batch_prunes_pages_and_upserts_without_rewrite(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["customer_id"], sort_by="customer_id")
    table.upsert(
        spark.range(100_000, numPartitions=1).selectExpr(
            "id * 7919 % 100000 AS customer_id", "0 AS visits"
        )
    )
    batch_df, (first_folder,) = (
        spark.sql("SELECT explode(array(7L, 50000L, 99999L)) AS customer_id"),
        table.folders,
    )
    filtered_df = table.read(build_range_filter(batch_df, "customer_id"))
    assert len(filtered_df.collect()) == 3
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 4_000

    for visits in (1, 2, 3):
        table.upsert(batch_df.withColumn("visits", lit(visits)))
    assert table.folders[0] == first_folder
    assert dict(table.read(build_range_filter(batch_df, "customer_id")).collect()) == {
        7: 3,
        50_000: 3,
        99_999: 3,
    }
    assert collect_sorted_rows(
        open_table(spark, str(tmp_path)).read().groupBy("visits").count()
    ) == [(0, 99_997), (3, 3)]


def test_expiration_drops_fully_expired_folders_without_rewrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for start in (0, 10):
        table.append(spark.range(start, start + 10))
    expired, partially_expired = table.folders
    table.append_and_expire(spark.range(20, 21), col("id") >= 15)
    assert (table.folders[0], table.unused_folders(), table.read().count()) == (
        partially_expired,
        [expired],
        11,
    )


def test_outlier_id_does_not_widen_range_filter(spark):
    batch_df = spark.range(990, 1_000).union(spark.range(3, 4))
    assert sorted(
        collect_sorted_rows(
            spark.range(1_000).filter(build_range_filter(batch_df, "id"))
        )
    ) == sorted(collect_sorted_rows(batch_df))


def test_csv_tables_and_exports_round_trip_text(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(EDGE_CASE_TEXTS)), "id int, text string")
    assert collect_sorted_rows(
        Outputs(spark, str(tmp_path)).store("texts", df, "csv")
    ) == collect_sorted_rows(df)

    manifest = publish(df, str(tmp_path / "an export"))
    assert collect_sorted_rows(
        read_published(spark, manifest, df.schema)
    ) == collect_sorted_rows(df.replace("", None))
    records = [
        record
        for header, *records in read_csv_files(tmp_path / "an export")
        for record in records
    ]
    assert {int(row_id): text for row_id, text in records} == {
        i: text or "" for i, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_manifest_lists_only_files_from_last_committed_export(
    spark, awkward_dir, tmp_path
):
    first_export = collect_sorted_rows(
        evaluation.publish_comparison(spark, awkward_dir, str(tmp_path))
    )
    assert (
        collect_sorted_rows(
            evaluation.publish_comparison(spark, awkward_dir, str(tmp_path))
        )
        == first_export
    )
    with stop_before_commit("export", 3):
        evaluation.publish_comparison(spark, awkward_dir, str(tmp_path))

    manifest = json.loads((tmp_path / "export" / "_manifest.json").read_text())
    assert manifest["globalUploadSettings"] == {
        "format": "CSV",
        "delimiter": ",",
        "containsHeader": "true",
    }
    listed_paths = {
        Path(unquote(urlparse(uri).path))
        for location in manifest["fileLocations"]
        for uri in location["URIs"]
    }
    assert listed_paths == set(tmp_path.glob("export/revision-00000002-*/*.csv"))


def test_baseline_labels_exclude_features_and_are_overwritten_on_rerun(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    labels.label_ground_truth(
        spark,
        write_tables(tmp_path / "old", card_transactions=[payment(1)]),
        output_dir,
    )
    risky_payment = payment(2, velocity_24h=9)
    labels.label_ground_truth(
        spark,
        write_tables(tmp_path / "new", card_transactions=[risky_payment]),
        output_dir,
    )
    (folder,) = Outputs(spark, output_dir).table("baseline_labels").folders
    assert read_csv_files(folder) == [
        [["transaction_id", "true_label"], ["2", "SUSPICIOUS"]]
    ]

    (location,) = json.loads(
        Path(output_dir, "baseline_labels", "_manifest.json").read_text()
    )["fileLocations"]
    assert collect_sorted_rows(spark.read.csv(location["URIs"], header=True)) == [
        ("2", "SUSPICIOUS")
    ]
    assert spark.read.csv(
        f"{output_dir}/baseline_labels", "transaction_id string, true_label string"
    ).isEmpty()


def test_evaluation_partitions_by_model_version_and_reports_zero_counts(
    spark, awkward_dir, tmp_path
):
    outcomes_df = evaluation.evaluate_predictions(spark, awkward_dir, str(tmp_path))
    totals = {
        row.pop("model_version"): row
        for row in json.loads((tmp_path / "outcome_totals.json").read_text())
    }
    assert totals["unjudged"] == {"tp": 0, "tn": 0, "fp": 0, "fn": 0}
    assert (
        totals["v2"]["fp"]
        == outcomes_df.filter("model_version = 'v2' AND outcome = 'FP'").count()
    )
    ((header, *records),) = read_csv_files(
        next(tmp_path.glob("outcomes/*/model_version=v2"))
    )
    assert header == ["transaction_id", "truth", "prediction", "score", "outcome"]
    assert len(records) == sum(totals["v2"].values())

    comparison_df = evaluation.compare_versions(spark, awkward_dir, str(tmp_path))
    summary = json.loads((tmp_path / "comparison_summary.json").read_text())
    assert summary == {
        "rows": len(comparison_df.collect()),
        "columns": comparison_df.columns,
    }


@pytest.mark.parametrize(
    "job", [evaluation.evaluate_predictions, evaluation.compare_versions]
)
def test_totals_are_observed_during_single_write_action(
    spark, sample_dir, tmp_path, job
):
    with actions(spark) as plans:
        result_df = job(spark, sample_dir, str(tmp_path))
    assert len(plans) == 1 and "CollectMetrics" in plans[0]
    (report,) = (json.loads(path.read_text()) for path in tmp_path.glob("*.json"))
    if job is evaluation.evaluate_predictions:
        assert report == [
            row.asDict() for row in sorted(outcome_totals(result_df).collect())
        ]
    else:
        assert report["rows"] == result_df.count()


def test_reads_plain_csv_inputs(spark, tmp_path):
    (tmp_path / "card_transactions.csv").write_text(
        f"{HEADER}\n1,3500.5,HIGH,TECH,2,MX,MX,True,False,20,4\n"
    )
    profile_header = "customer_id,avg_amount,common_country,preferred_category,avg_velocity,usual_card_present"
    old_profile = "4,9000,BR,TECH,3,True"
    current_profile = "4,100.0,MX,FOOD,3,True"
    (tmp_path / "customer_profiles.csv").write_text(
        f"{profile_header}\n{old_profile}\n{current_profile}\n"
    )
    assert scoring.score_operational(spark, str(tmp_path)).first().risk_score == 75
    assert scoring.score_behavioral(spark, str(tmp_path)).first().behavioral_score == 85
    with pytest.raises(FileNotFoundError, match="ground_truth"):
        read_input(spark, str(tmp_path), "ground_truth")


def test_later_profile_file_takes_precedence_and_quoted_newlines_are_preserved(
    spark, tmp_path
):
    (tmp_path / "customer_profiles.csv").mkdir()
    filler_records = "".join(f"{customer_id},BR\n" for customer_id in range(10, 200))
    for name, records in (
        ("part-0.csv", "4,old\n"),
        ("part-1.csv", f'{filler_records}4,"new\nline"\n'),
    ):
        (tmp_path / "customer_profiles.csv" / name).write_text(
            f"customer_id,common_country\n{records}"
        )
    profiles_df = read_input(spark, str(tmp_path), "customer_profiles").filter(
        "customer_id = 4"
    )
    assert collect_sorted_rows(profiles_df) == [(4, "new\nline", 192), (4, "old", 1)]


def test_csv_input_parses_nan_variants_and_rejects_non_numeric_values(spark, tmp_path):
    csv_path = tmp_path / "card_transactions.csv"
    csv_path.write_text("transaction_id,amount\n1,nan\n2,NaN\n3,-inf\n4,\n")
    amounts = [
        str(amount)
        for _, amount in collect_sorted_rows(
            read_input(spark, str(tmp_path), "card_transactions")
        )
    ]
    assert amounts == ["nan", "nan", "-inf", "None"]
    csv_path.write_text("transaction_id,amount\n1,much\n")
    with pytest.raises(Exception, match="amount is not a number: much"):
        read_input(spark, str(tmp_path), "card_transactions").collect()


def test_job_output_can_be_read_by_downstream_jobs(spark, awkward_dir, tmp_path):
    data_dir = str(tmp_path)
    scores_df = features.score_raw_authorizations(spark, awkward_dir, data_dir).select(
        "auth_id", "risk_score"
    )
    assert collect_sorted_rows(
        classify_with_rules(spark, data_dir).select("transaction_id", "risk_score")
    ) == collect_sorted_rows(scores_df)
    build_customer_profiles(spark, data_dir, data_dir)
    assert (
        scoring.score_behavioral(spark, data_dir)
        .filter("has_profile != (customer_id IS NOT NULL)")
        .isEmpty()
    )


def test_profiles_use_only_transactions_before_cutoff(spark, tmp_path):
    history = [
        payment(1, ts=TIMESTAMPS[0], amount=10.0),
        payment(2, ts=TIMESTAMPS[1], amount=30.0),
    ]
    profiles_df = build_customer_profiles(
        spark,
        write_tables(tmp_path, card_transactions=history),
        before=str(TIMESTAMPS[1]),
    )
    assert collect_sorted_rows(profiles_df) == [(1, 10.0, "BR", "FOOD", 1.0, True, 1)]


def test_validation_splits_clean_and_quarantined_rows_and_counts_problems(
    spark, awkward_dir, tmp_path
):
    problems = ingestion.validate_transactions(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    outputs = Outputs(spark, str(tmp_path))
    clean_df, quarantined_df = (
        outputs.table(f"{name}_transactions").read()
        for name in ("clean", "quarantined")
    )
    invalid_ids = {row.transaction_id for row in problems if row.problem != "repeated"}
    assert sorted(row.transaction_id for row in quarantined_df.collect()) == sorted(
        invalid_ids
    )
    deduplicated_df = read_input(spark, awkward_dir, "card_transactions").distinct()
    assert repr(
        collect_sorted_rows(clean_df.unionByName(quarantined_df.drop("problems")))
    ) == repr(collect_sorted_rows(deduplicated_df))
    assert sum(entry["count"] for entry in outputs.load("problem_counts")) == len(
        problems
    )


def test_validation_fails_on_missing_or_mistyped_columns(spark, awkward_dir, tmp_path):
    invalid_df = read_input(spark, awkward_dir, "card_transactions").drop("ip_country")
    invalid_df.withColumn("amount", col("amount").cast("string")).write.parquet(
        f"{tmp_path}/card_transactions.parquet"
    )
    read_input(spark, awkward_dir, "customer_profiles").write.parquet(
        f"{tmp_path}/customer_profiles.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="amount should be double but is string; ip_country .* is missing",
    ):
        ingestion.validate_transactions(spark, str(tmp_path))


def test_ingestion_quarantines_malformed_lines_with_reasons(spark, tmp_path):
    # These malformed lines are synthetic test data.
    invalid_lines = {
        '2,5.0,"LOW,FOOD,1,BR,BR,true,true,9,1': "bad_quoting",
        "3,5.0,LOW": "wrong_field_count",
        ",5.0,LOW,FOOD,1,BR,BR,true,true,9,1": "missing_transaction_id",
        "4,1e3,LOW,FOOD,1,BR,BR,true,true,9,1": "bad_amount",
        "5,5.0,LOW,FOOD,1,BR,BR,yes,true,9,1": "bad_device_changed",
    }
    valid_line = '1,"-5.25", LOW,"A, ""B""",,"",BR,TRUE,false,9,1'
    (tmp_path / "deliveries").mkdir()
    (tmp_path / "deliveries" / "a.csv").write_bytes(
        "\r\n".join([HEADER, valid_line, "", *invalid_lines]).encode()
    )
    (tmp_path / "deliveries" / "b.csv").write_text(valid_line)

    for _ in range(2):
        ingested_df = ingestion.ingest_transaction_files(
            spark, str(tmp_path), str(tmp_path)
        )
        assert collect_sorted_rows(ingested_df) == [
            ("a.csv", 1, -5.25, " LOW", 'A, "B"', None, None, "BR", True, False, 9, 1)
        ]
    quarantined_rows = (
        Outputs(spark, str(tmp_path)).table("quarantined_lines").read().collect()
    )
    assert {
        row.raw_line.rstrip("\r"): row.reason for row in quarantined_rows
    } == invalid_lines | {valid_line: "bad_header"}

    error_rows = [
        ("a.csv", reason, 1, line_no, 1 / 6)
        for line_no, reason in enumerate(invalid_lines.values(), start=4)
    ]
    expected = sorted(
        [
            *error_rows,
            ("a.csv", "valid", 1, 2, 1 / 6),
            ("b.csv", "bad_header", 1, 1, 1.0),
        ]
    )
    assert (
        collect_sorted_rows(ingestion.delivery_quality_report(spark, str(tmp_path)))
        == expected
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text("\n".join(map(str, range(1, 501))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines = read_delivered_files(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in lines}) == 1_000
    assert all(int(row.raw_line) == row.line_no for row in lines)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    first_file, *_ = materialize(spark.range(3)).inputFiles()
    assert urlparse(first_file).path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir():
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = "local[2]"
    session.sparkContext.getCheckpointDir.side_effect = [None, "file:/chosen"]
    assert get_scratch_folder(session) == "file:/chosen"
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_cluster_session_without_checkpoint_dir_raises():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(session)
