"""Best items by inner product, compared with all products of made-up vectors."""

from __future__ import annotations

import numpy as np

from starloom.operators.best_products import best_products


def test_best_products_leave_out_known_items_and_few_rows_pass_on(spark):
    random = np.random.default_rng(3)
    users = random.integers(-9, 9, (30, 4)).astype(float)
    items = random.integers(-9, 9, (500, 4)).astype(float)
    known = {(u, i) for u in range(30) for i in range(0, 500) if (u + i) % 3 == 0 or u == 7}
    vectors = "array<float>"
    got = best_products(
        spark.createDataFrame(list(enumerate(users.tolist())), f"user_id int, features {vectors}"),
        spark.createDataFrame(list(enumerate(items.tolist())), f"item int, features {vectors}"),
        spark.createDataFrame(sorted(known), "user_id int, item int"), 5).toPandas()
    groups = spark.sparkContext.defaultParallelism
    assert got.groupby("user_id").size().max() <= 5 * groups  # not more where more is known
    scores = users @ items.T
    for user in range(30):
        free = [i for i in range(500) if (user, i) not in known]
        best = sorted(free, key=lambda i: (-scores[user, i], i))[:5]
        mine = got[got.user_id == user].sort_values(["score", "item"], ascending=[False, True])
        assert mine.item.tolist()[:5] == best
        assert mine.score.tolist()[:5] == [scores[user, i] for i in best]
