"""The soft-voting ensemble on planted signal: probability bounds, vote arithmetic,
importances and an AUC floor."""

import random


from hookline.operators import metrics as ME
from hookline.operators import models as MO


def test_ensemble_on_planted_signal(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(240):
        y = i % 2
        x = [rnd.gauss(2.0 * y, 1.0), rnd.gauss(0, 1), rnd.gauss(-y, 1.0), rnd.random()]
        rows.append((i, y, x + [(v - 0.5) / 2 for v in x]))
    df = MO.with_vector(spark.createDataFrame(rows, "record_id long, label int, features array<double>"))
    train, test = df.where("record_id % 5 <> 0"), df.where("record_id % 5 = 0")
    model = MO.SoftVotingEnsemble().fit(train)
    scored = model.transform(test).select("label", "p_forest", "p_boosted", "p_logistic",
                                          "score", "prediction").collect()
    for r in scored:
        for c in ("p_forest", "p_boosted", "p_logistic"):
            assert 0.0 <= r[c] <= 1.0
        assert abs(r["score"] - (r["p_forest"] + r["p_boosted"] + r["p_logistic"]) / 3) < 1e-12
        assert r["prediction"] == int(r["score"] > 0.5)
    sdf = spark.createDataFrame([(r["label"], r["score"]) for r in scored], "label int, score double")
    assert ME.roc_auc(sdf).first()["auc"] >= 0.8
    imp = MO.mean_importances(model.forest, model.boosted)
    assert abs(sum(imp) - 1.0) < 1e-9 and len(imp) == 8
