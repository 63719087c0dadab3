import pytest
from tessera.plans import feature_jobs as fj


def test_histogram_and_scores_laws(spark, sf01):
    h = fj.pair_histogram_job(spark, sf01).collect()
    assert h and all(len(r.hist) == 16 and abs(sum(r.hist) - 1.0) < 1e-9 for r in h)
    s = fj.predict_similarity_job(spark, sf01, save=False).collect()
    assert all(0.0 <= r.score <= 1.0 for r in s)
