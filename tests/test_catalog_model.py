"""The catalogue wraps every stored analysis; the completion model learns and is calibrated."""

import json
import math
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from foodflow.plans import catalog, model
from foodflow.sources.tables import Source


def test_catalog_rows_equal_each_analysis(spark, data_dir):
    src = Source(spark, str(data_dir / "sf0.001"))
    long = catalog.analysis_catalog(src)
    found = defaultdict(list)
    for r in long.collect():
        found[r.question].append((json.loads(r.row_json), r.x, r.y))
    for key, q in catalog.CATALOG.items():
        want = []
        for r in q.fn(src).collect():
            row = {k: float(v) if isinstance(v, Decimal) else v for k, v in r.asDict().items() if v is not None}
            x = None if q.x is None or r[q.x] is None else str(r[q.x])
            want.append((row, x, None if q.y is None or r[q.y] is None else float(r[q.y])))
        order = lambda entry: json.dumps(entry, sort_keys=True)
        assert sorted(found[key], key=order) == sorted(want, key=order), key
    bars = long.where("kind = 'bar'").where(F.col("x_col").isNull()).count()
    assert bars == 0


def test_model_scores_every_listing_and_beats_noise(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    src = Source(spark, folder)
    trained = model.train_completion_model(src)
    rows = trained.scores.collect()
    assert len(rows) == src.food_listings.count()
    assert all(0.0 <= r.p_completed <= 1.0 for r in rows)
    m = trained.metrics.first()
    assert m.n_holdout == sum(1 for r in rows if r.food_id % 10 == 0)
    assert m.holdout_log_loss <= m.baseline_log_loss + 0.01
    chance = 3 * math.sqrt(m.train_base_rate * (1 - m.train_base_rate) / m.n_holdout)
    assert abs(m.holdout_mean_p - m.holdout_label_mean) <= max(0.02, chance)


def test_model_learns_a_real_signal(spark, tmp_path):
    """Made-up listings where meal type decides completion; the model must find it."""
    rows, claims = [], []
    for i in range(1, 2001):
        meal = ["Breakfast", "Lunch", "Dinner", "Snacks"][i % 4]
        rows.append((i, "Soup", 5, None, 1, "Restaurant", "Ellby", "Vegan", meal))
        if meal in ("Lunch", "Dinner") or i % 17 == 0:
            claims.append((i, i, 1, "Completed", None))
    listings = spark.createDataFrame(
        rows,
        "food_id bigint, food_name string, quantity int, expiry_date date, provider_id bigint, "
        "provider_type string, location string, food_type string, meal_type string",
    )
    c = spark.createDataFrame(claims, "claim_id bigint, food_id bigint, receiver_id bigint, status string, timestamp timestamp_ntz")
    src = Source(spark, None, {"food_listings": listings, "claims": c})
    scored = {r.food_id: r.p_completed for r in model.completion_model(src).collect()}
    held = [i for i in scored if i % 10 == 0]
    ll = -sum(math.log(scored[i]) if (i % 4 in (1, 2) or i % 17 == 0) else math.log(1 - scored[i]) for i in held) / len(held)
    assert ll < 0.35


def test_catalog_question_and_chart_frame(spark, data_dir):
    src = Source(spark, str(data_dir / "sf0.001"))
    q = catalog.CATALOG["food_type_listings"]
    frame = catalog.chart_frame(catalog.run(src, q.key), q.x, q.y)
    assert frame.columns == ["food_type", "total_listings"] and frame.count() == 3


def test_questions_from_published_summary_equal_direct(spark, data_dir):
    src = Source(spark, str(data_dir / "odd"))
    with_summary = catalog.with_summary(src)
    from foodflow.plans import analyses, reports

    for fn in [analyses.food_type_claim_rate, analyses.weekday_net_quantity, analyses.meal_waste,
               analyses.provider_unclaimed_quantity, analyses.food_not_completed, reports.available_listings_as_of,
               reports.expired_unclaimed_as_of, reports.provider_scorecard, reports.expiry_calendar]:
        a = sorted(map(tuple, fn(src).collect()), key=str)
        b = sorted(map(tuple, fn(with_summary).collect()), key=str)
        assert a == b, fn.__name__


def test_catalogue_answers_are_written_question_by_question(spark, data_dir):
    """The result holds no question's joins, so the driver never broadcasts for all of them at once."""
    plan = catalog.analysis_catalog(Source(spark, str(data_dir / "sf0.001")))._jdf.queryExecution().toString()
    assert "Join" not in plan and "Aggregate" not in plan
