"""Census ingestion, dictionaries, splits and profiles against DuckDB recomputations."""

from __future__ import annotations

import pytest

from table_checks import assert_same, duck
from sparkmill.plans import census, census_models


CASES = [
    (census.census_ingest, census.CLEAN_CENSUS_SQL),
    (census.census_category_index, census.CATEGORY_INDEX_SQL),
    (census.census_income_rates, census.INCOME_RATES_SQL),
    (census.census_keyed_split, census.KEYED_SPLIT_SQL),
    (census.census_split_counts, census.SPLIT_COUNTS_SQL),
    (census.census_preview, census.PREVIEW_SQL),
    (census.census_quality_profile, census.QUALITY_PROFILE_SQL),
    (census.census_feature_auc, census.FEATURE_AUC_SQL),
    (census.census_vector_index, census.VECTOR_INDEX_SQL),
    (census_models.census_naive_bayes_params, census.NAIVE_BAYES_PARAMS_SQL),
    (census.census_one_hot, census.ONE_HOT_SQL),
    (census.census_feature_vectors, census.FEATURE_VECTORS_SQL),
    (census_models.census_income_naive_bayes, census.NAIVE_BAYES_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, query, sql, which):
    import os

    folder = os.path.join(data_root, which)
    assert_same(query(spark, folder), duck(folder), sql)


def test_quantiles_are_column_values_within_rank_error(spark, sf001):
    rows = census.census_numeric_quantiles(spark, sf001).collect()
    clean = census.clean_rows(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["feature"], []).append(r)
    for feature, qs in by.items():
        values = sorted(float(c[feature]) for c in clean if c[feature] is not None)
        n = len(values)
        qs.sort(key=lambda r: r["p"])
        assert all(a["value"] <= b["value"] for a, b in zip(qs, qs[1:]))
        for q in qs:
            assert q["value"] in set(values)
            lo = sum(v < q["value"] for v in values)
            hi = sum(v <= q["value"] for v in values)
            target = q["p"] * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
