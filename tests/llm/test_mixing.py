import pytest

from tessera.llm import mixing


def targets_by_hand(sizes: list[float], weights: list[int], most: int = 3) -> list[float]:
    """Share the total by weight, again and again, until no target is above its limit."""
    fixed: dict[int, float] = {}
    while True:
        rest = [i for i in range(len(sizes)) if i not in fixed]
        left = sum(sizes) - sum(fixed.values())
        share = {i: left * weights[i] / sum(weights[j] for j in rest) for i in rest}
        over = [i for i in rest if share[i] > most * sizes[i]]
        if not over:
            return [fixed.get(i, share.get(i)) for i in range(len(sizes))]
        fixed |= {i: most * sizes[i] for i in over}


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 2, 3000], [5, 0, 900, 7, 7, 1], [100], [1, 1, 1, 5000, 40, 2]])
def test_targets_equal_repeated_sharing(spark, sizes):
    weights = [i % 3 + 1 for i in range(len(sizes))]
    rows = [(f"s{i}", size, weight) for i, (size, weight) in enumerate(zip(sizes, weights))]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int"))
    found = [r["target"] for r in got.orderBy("source").collect()]
    assert found == pytest.approx(targets_by_hand(sizes, weights))


def test_mix_comes_near_its_targets_and_agrees_with_its_plan(spark):
    rows = [(i, "word " * (i % 50 + 1), f"s{i % 4}") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs).toPandas()
    taken = (plan["copies"] * plan["size"]).groupby(plan["source"]).sum()
    assert taken.to_numpy() == pytest.approx(plan.groupby("source")["target"].first().to_numpy(), rel=0.05)
    mixed = {r["doc_id"]: r["count"] for r in mixing.mix_documents(docs).groupBy("doc_id").count().collect()}
    assert mixed == {i: n for i, n in zip(plan["doc_id"], plan["copies"]) if n}


def test_sources_of_few_uneven_documents_come_near_their_targets(spark):
    # 40 documents per source, one of them many times as long as most.
    rows = [(i, "word " * (i // 5 % 9 + 1 if i // 5 else 40), f"s{i % 5}") for i in range(200)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    taken = (plan["copies"] * plan["size"]).groupby(plan["source"]).sum()
    assert taken.to_numpy() == pytest.approx(plan.groupby("source")["target"].first().to_numpy(), rel=0.05)


def test_odd_documents(odd_docs, no_docs):
    plan = mixing.mixing_plan(odd_docs).collect()
    assert len(plan) == odd_docs.count() and max(r["copies"] for r in plan) <= 3
    assert {r["size"] for r in plan if r["doc_id"] in (5, 6, 7)} == {0}
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.mix_documents(odd_docs).count() == sum(r["copies"] for r in plan)
    assert mixing.mix_documents(no_docs).count() == 0
