"""Tests for strict profile lookups and for ingesting profile files without metadata columns. All data is synthetic."""

import math

import pytest

from cardsift.operators.profile_audit import doubtful_lookups
from cardsift.operators.profiles import (
    MissingProfileError,
    attach_profiles,
    current_profiles,
)
from cardsift.operators.rows import create_small_df
from cardsift.plans.customer_memory import score_against_delivered_memory
from cardsift.plans.scoring import score_behavioral
from cardsift.sources.inputs import read_input, read_inputs
from cardsift.sources.outputs import Outputs
from cardsift.sources.schemas import MEMORY_FILE_SCHEMA, to_ddl
from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import (
    actions,
    assert_matches_sql,
    payment,
    collect_sorted_rows,
    write_tables,
)

BASELINE_FEATURES = (100.0, "BR", "FOOD", 1.0, True)
FOREIGN_COUNTRY_FEATURES = (100.0, "US", "FOOD", 1.0, True)
MISSING_FEATURES = (math.nan, None, "", None, None)
COUNTRY_MISMATCH_REASON = "Country differs from customer pattern"


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def memory(spark, rows, *extra_columns):
    return create_small_df(
        spark, rows, ", ".join([to_ddl(MEMORY_FILE_SCHEMA), *extra_columns])
    )


def create_payments_df(spark, *customer_ids):
    return create_small_df(
        spark,
        list(enumerate(customer_ids)),
        "transaction_id bigint, customer_id bigint",
    )


def countries(enriched_df):
    return collect_sorted_rows(
        enriched_df.select("transaction_id", "common_country", "has_profile")
    )


def test_parquet_profiles_without_ids_produce_same_scores(spark, awkward_dir, tmp_path):
    transactions_df, profiles_df = read_inputs(
        spark, awkward_dir, "card_transactions", "customer_profiles"
    )
    features_df = current_profiles(profiles_df).select(*MEMORY_FILE_SCHEMA)
    features_df.union(features_df).write.parquet(
        f"{tmp_path}/customer_profiles.parquet"
    )
    transactions_df.write.parquet(f"{tmp_path}/card_transactions.parquet")
    assert_matches_sql(
        score_behavioral(spark, str(tmp_path)),
        REFERENCE_SQL_BY_JOB[score_behavioral],
        awkward_dir,
    )


@pytest.mark.usefixtures("either_join")
def test_conflicting_profiles_without_tiebreaker_raise_even_on_count(spark):
    swapped_null_rows = [
        (1, 1.0, "BR", None, 1.0, True),
        (1, 1.0, None, "BR", 1.0, True),
    ]
    for profiles_df in (
        memory(spark, [(1, *BASELINE_FEATURES), (1, *FOREIGN_COUNTRY_FEATURES)]),
        memory(spark, swapped_null_rows),
        memory(
            spark,
            [(1, *BASELINE_FEATURES, None), (1, *FOREIGN_COUNTRY_FEATURES, None)],
            "profile_id bigint",
        ),
        memory(
            spark,
            [
                (1, *MISSING_FEATURES, 1),
                (1, *BASELINE_FEATURES, 2),
                (1, *FOREIGN_COUNTRY_FEATURES, 2),
            ],
            "profile_id bigint",
        ),
    ):
        with pytest.raises(Exception, match="Customer 1 has different profiles"):
            attach_profiles(create_payments_df(spark, 1), profiles_df).count()


@pytest.mark.usefixtures("either_join")
def test_selects_latest_profile_by_custom_order_and_ignores_duplicates(spark):
    rows = [
        (1, *BASELINE_FEATURES, "b", 1),
        (1, *FOREIGN_COUNTRY_FEATURES, "b", 2),
        (1, *MISSING_FEATURES, "a", 3),
        *[(2, *MISSING_FEATURES, None, None)] * 3,
    ]
    profiles_df = memory(
        spark,
        [
            *rows,
            (None, *BASELINE_FEATURES, "", 0),
            (None, *FOREIGN_COUNTRY_FEATURES, "", 0),
        ],
        "file string",
        "line int",
    )
    for order_by, country in ((["file", "line"], "US"), ("line", None)):
        enriched_df = attach_profiles(
            create_payments_df(spark, 1, 2), profiles_df, order_by=order_by
        )
        assert countries(enriched_df) == [(0, country, True), (1, None, True)]


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("stranger", [7, None])
def test_unknown_customer_follows_on_missing_policy(spark, stranger):
    transactions_df = create_payments_df(spark, 1, stranger)
    profiles_df = memory(spark, [(1, *BASELINE_FEATURES)])
    with pytest.raises(
        Exception,
        match=f"Customer {stranger or 'null'} of transaction 1 has no profile",
    ):
        attach_profiles(transactions_df, profiles_df).filter(
            "has_profile AND avg_amount > 0"
        ).count()
    assert countries(attach_profiles(transactions_df, profiles_df, "keep")) == [
        (0, "BR", True),
        (1, None, False),
    ]
    assert countries(attach_profiles(transactions_df, profiles_df, "drop")) == [
        (0, "BR", True)
    ]
    with pytest.raises(ValueError, match="on_missing"):
        attach_profiles(transactions_df, profiles_df, "guess")


def test_profile_validation_triggers_no_extra_actions(spark, sample_dir):
    with actions(spark) as plans:
        scored_df = score_behavioral(spark, sample_dir, on_missing="error")
    assert plans == []
    with pytest.raises(Exception, match="has no profile"):
        scored_df.collect()


@pytest.mark.usefixtures("either_join")
def test_audit_reports_all_customers_that_fail_strict_lookup(spark, tmp_path):
    payments = [
        payment(txn_id, customer_id=txn_id % 6 or None, device_changed=txn_id > 5)
        for txn_id in [*range(12), 3]
    ]
    transactions_df = read_input(
        spark, write_tables(tmp_path, card_transactions=payments), "card_transactions"
    )
    by_customer = {
        1: [
            (*FOREIGN_COUNTRY_FEATURES, 1),
            (*BASELINE_FEATURES, 2),
            (*BASELINE_FEATURES, 2),
        ],
        2: [
            (*BASELINE_FEATURES, 2),
            (*FOREIGN_COUNTRY_FEATURES, 2),
            (*BASELINE_FEATURES[:4], None, 2),
        ],
        3: [
            (*BASELINE_FEATURES, 2),
            (*MISSING_FEATURES, 1),
            (*FOREIGN_COUNTRY_FEATURES, 1),
        ],
        4: [(*MISSING_FEATURES, None)] * 2,
    }
    rows = [
        (customer_id, *row, profile_id)
        for customer_id, history in by_customer.items()
        for profile_id, row in enumerate(history)
    ]
    profiles_df = memory(spark, rows, "day int", "profile_id bigint")

    assert collect_sorted_rows(
        doubtful_lookups(transactions_df, profiles_df, "day")
    ) == [
        (2, "ambiguous", "common_country,usual_card_present", 2, 20_000, None),
        (3, "overridden", "common_country", 2, 20_000, 1),
        (5, "unknown", None, 2, 20_000, None),
        (None, "guest", None, 2, 20_000, None),
    ]
    valid_filter = "customer_id NOT IN (2, 5)"
    assert (
        attach_profiles(
            transactions_df.filter(valid_filter),
            profiles_df.filter(valid_filter),
            order_by="day",
        ).count()
        == 7
    )
    ambiguous_df = doubtful_lookups(
        transactions_df, profiles_df.select(*MEMORY_FILE_SCHEMA)
    ).filter("problem = 'ambiguous'")
    assert collect_sorted_rows(ambiguous_df.select("customer_id")) == [(1,), (2,), (3,)]


@pytest.mark.usefixtures("either_join")
def test_ingested_profiles_are_stored_or_quarantined_and_used_for_scoring(
    spark, tmp_path
):
    transactions = [
        payment(txn_id, customer_id=txn_id or None) for txn_id in (0, 1, 1, 2, 3)
    ]
    data_dir = write_tables(tmp_path / "data", card_transactions=transactions)
    paths = {source: f"{tmp_path}/{source}" for source in ("csv", "parquet")}
    output_dir = f"{tmp_path}/output"
    memory(
        spark,
        [(1, *BASELINE_FEATURES), (2, *MISSING_FEATURES)] * 2
        + [(1, *FOREIGN_COUNTRY_FEATURES)],
    ).write.parquet(paths["parquet"])
    (tmp_path / "csv").mkdir()
    for name, records in {
        "b.csv": "1,100,US,FOOD,1,True\n",
        "a.csv": '1,100,BR,FOOD,1,True\n2,nan,,"",,\n',
    }.items():
        (tmp_path / "csv" / name).write_text(
            f"{','.join(MEMORY_FILE_SCHEMA)}\n{records}"
        )

    assert collect_sorted_rows(
        score_against_delivered_memory(spark, data_dir, output_dir, **paths).drop(
            "customer_id"
        )
    ) == [
        ("csv", 0, "unknown", None, None),
        ("csv", 1, "scored", 25, COUNTRY_MISMATCH_REASON),
        ("csv", 2, "scored", 0, ""),
        ("csv", 3, "unknown", None, None),
        ("parquet", 0, "unknown", None, None),
        ("parquet", 1, "ambiguous", None, None),
        ("parquet", 2, "scored", 20, "Merchant category differs from customer pattern"),
        ("parquet", 3, "unknown", None, None),
    ]
    for source, quarantined, counts in (
        ("csv", [], (2, 0)),
        (
            "parquet",
            [BASELINE_FEATURES, BASELINE_FEATURES, FOREIGN_COUNTRY_FEATURES],
            (1, 1),
        ),
    ):
        outputs = Outputs(spark, f"{output_dir}/{source}")
        assert collect_sorted_rows(outputs.table("quarantined_profiles").read()) == [
            (1, *row) for row in quarantined
        ]
        assert outputs.load("memory_counts") == dict(
            zip(("usable", "ambiguous"), counts, strict=True)
        )
    rescored_df = score_behavioral(
        spark, f"{output_dir}/csv", on_missing="drop"
    ).select("transaction_id", "behavioral_score")
    assert collect_sorted_rows(rescored_df) == [(1, 25), (1, 25), (2, 0)]


def test_strict_mode_fails_only_for_customers_with_transactions(spark, tmp_path):
    profiles_path = f"{tmp_path}/delivery"
    memory(
        spark,
        [
            (1, *BASELINE_FEATURES),
            (2, *BASELINE_FEATURES),
            (2, *FOREIGN_COUNTRY_FEATURES),
        ],
    ).write.parquet(profiles_path)

    def score_customer(customer_id):
        data_dir = write_tables(
            tmp_path / str(customer_id),
            card_transactions=[payment(9, customer_id=customer_id)],
        )
        return score_against_delivered_memory(
            spark, data_dir, parquet=profiles_path, strict=True
        )

    assert score_customer(1).first().status == "scored"
    for customer_id, status in ((2, "ambiguous"), (3, "unknown")):
        with pytest.raises(MissingProfileError, match=f"transaction 9 is {status}"):
            score_customer(customer_id)


@pytest.mark.parametrize("source", ["csv", "parquet"])
@pytest.mark.parametrize("faulty_file", ["a", "c"])
def test_ingestion_fails_if_any_file_is_missing_a_column(
    spark, empty_dir, tmp_path, source, faulty_file
):
    profiles_df = memory(spark, [(1, *BASELINE_FEATURES)]).coalesce(1)
    profiles_df.write.save(f"{tmp_path}/delivery/b", source, header=True)
    profiles_df.drop("avg_velocity").write.save(
        f"{tmp_path}/delivery/{faulty_file}", source, header=True
    )
    with pytest.raises(
        Exception, match="avg_velocity should be double but is missing|CSV header"
    ):
        score_against_delivered_memory(
            spark, empty_dir, f"{tmp_path}/output", **{source: f"{tmp_path}/delivery/*"}
        )
    assert (
        not Outputs(spark, f"{tmp_path}/output/{source}")
        .table("customer_profiles")
        .exists
    )
