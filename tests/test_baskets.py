import itertools
import random
from collections import Counter

from kassa.operators.baskets import frequent_pairs


def test_frequent_pairs_brute_force(spark):
    rng = random.Random(11)
    codes = [f"C{i:03d}" for i in range(30)]
    # Made-up baskets: a few popular codes make some pairs frequent.
    baskets = []
    for i in range(400):
        k = rng.randint(1, 6)
        items = set(rng.sample(codes[:6], min(k, 3)) + rng.sample(codes, k))
        baskets.append((f"r{i}", sorted(items)))
    df = spark.createDataFrame(baskets, "id string, items array<string>")
    got = sorted((r.item_a, r.item_b, r.receipts, round(r.support, 12)) for r in frequent_pairs(df, 20).collect())
    counts = Counter(p for _, items in baskets for p in itertools.combinations(sorted(items), 2))
    want = sorted((a, b, c, round(c / len(baskets), 12)) for (a, b), c in counts.items() if c >= 20)
    assert want and got == want
