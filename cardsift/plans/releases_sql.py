"""DuckDB reference query for the diff between the two releases."""

from cardsift.plans.evaluation_sql import COMPARISON, CONFUSION_CELLS, OUTCOMES
from cardsift.plans.labels_sql import REVIEWED_TRUTH

_TABLE_QUERIES = {
    "truth": "SELECT transaction_id, true_label FROM ground_truth",
    **{
        f"outcomes_{version}": f"{OUTCOMES} WHERE model_version = '{version}'"
        for version in ("v1", "v2", "v3")
    },
    "comparison": COMPARISON,
    "confusion": CONFUSION_CELLS,
}


def _build_diff_query(name: str, rows: str) -> str:
    old_query, new_query = (
        f"(SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({rows.replace('ground_truth', truth_table)}))"
        for truth_table in ("ground_truth", "reviewed")
    )
    return f"""
        SELECT '{name}' AS table_name, '{name}/_manifest.json' AS location,
               (SELECT count(*) FROM {old_query}) AS rows_before, (SELECT count(*) FROM {new_query}) AS rows_after,
               (SELECT count(*) FROM ({new_query} EXCEPT ALL {old_query})) AS rows_added,
               (SELECT count(*) FROM ({old_query} EXCEPT ALL {new_query})) AS rows_removed"""


RELEASE_CHANGES = f"WITH reviewed AS ({REVIEWED_TRUTH}) " + " UNION ALL ".join(
    map(_build_diff_query, _TABLE_QUERIES, _TABLE_QUERIES.values())
)
