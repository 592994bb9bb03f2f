"""Fitted thresholds against trying each of them on every rated message."""

import random

from pyspark.sql import functions as F

from murmur.operators import calibration

SIDES = ("positive", "neutral", "negative")


def test_thresholds_equal_a_trial_of_each(spark):
    random.seed(2)
    rows = []
    for i in range(600):  # made-up ratings; texts name their own score
        score = random.choice([0, 0.05, -0.05, 0.07, -0.13, round(random.uniform(-1, 1), 4)])
        side = SIDES[0 if score > 0.1 else 2 if score < -0.2 else 1] if random.random() < 0.8 else random.choice(SIDES)
        rows.append((random.choice(["big", "mid", f"small{i % 30}"]), f"{score} {i}" + " " * random.randint(0, 4), side))
    rated = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "channel string, message string, label string, rater_id long")
    score = lambda df: df.withColumn("sentiment_score", F.split("message", " ")[0].cast("float"))

    def label(text, step):
        units = round(float(text.split()[0]) * 10000)
        return "positive" if units >= 100 * step else "negative" if units <= -100 * step else "neutral"

    def fitted(own):
        return min(range(1, 101), key=lambda s: (-sum(label(t, s) == side for t, side in own), abs(s - 5), s))

    training = [r for r in rows if len(r[1]) % 5]
    common = fitted([r[1:] for r in training])
    steps = {c: fitted(own) for c in {r[0] for r in rows} if len(own := [r[1:] for r in training if r[0] == c]) >= 20}
    chat = [(c, t, None) for c, t, _ in rows[:200]] + [(None, "0.07 x", None), ("big", None, None), ("big", None, None)]
    out = calibration.scorer_calibrated_labels(score(spark.createDataFrame(chat, "channel string, message string, timestamp timestamp")), rated, score)
    want = [(c, t, steps.get(c, common) / 100, t and label(t, steps.get(c, common)), t and label(t, 5)) for c, t, _ in chat]
    found = [(r.channel, r.message, r.threshold, r.label, r.fixed_label) for r in out.labels.collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and len(steps) == 2
    held = [r for r in rows if len(r[1]) % 5 == 0]
    assert out.held_out == len(held)
    assert abs(out.agreement - sum(label(t, steps.get(c, common)) == side for c, t, side in held) / len(held)) < 1e-9
    none = calibration.scorer_calibrated_labels(score(rated.withColumn("timestamp", F.lit(None))), rated.where("false"), score)
    assert none.held_out == 0 and {r.threshold for r in none.labels.collect()} == {0.05}
