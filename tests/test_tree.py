"""The tree of shortest links against links added one by one, the shortest first."""

import random

from choicelab.operators.tree import shortest_links
from choicelab.plans import queries, studies


def one_by_one(pairs):
    home, links = {}, set()
    for d, a, b in sorted((d, a, b) for a, b, d in pairs):
        one, other = (home.setdefault(x, {x}) for x in (a, b))
        if one is not other:
            links.add((a, b, d))
            one |= other
            home.update(dict.fromkeys(other, one))
    return links


def test_tree_equals_links_added_one_by_one(spark, scratch):
    def store(df, name):
        df.write.mode("overwrite").parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    rng = random.Random(2)
    # Many equal distances, a chain whose links get longer, a part that nothing joins to the rest.
    pairs = [(f"c{i:02}", f"c{j:02}", float(rng.randint(1, 6))) for i in range(14) for j in range(i + 1, 14)]
    pairs += [(f"d{i:02}", f"d{i + 1:02}", float(i)) for i in range(12)] + [("d00", "d12", 11.5), ("d03", "d07", 6.0)]
    got = shortest_links(spark.createDataFrame(pairs, "a string, b string, d double"), "a", "b", "d", store)
    assert got.columns == ["a", "b", "d"]
    assert {tuple(r) for r in got.collect()} == one_by_one(pairs)
    assert shortest_links(spark.createDataFrame(pairs[:0], "a string, b string, d double"), "a", "b", "d", store).count() == 0


def test_country_tree_joins_all_countries_with_six_shares(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pairs = [(a, b, round(d, 9)) for a, b, d in queries.country_preference_distance(spark, folder).where("distance IS NOT NULL").collect()]
    got = studies.country_tree(spark, folder)
    assert got.columns == ["ISO3_a", "ISO3_b", "distance"]
    assert {(a, b, round(d, 9)) for a, b, d in got.collect()} == one_by_one(pairs)
