"""How many pairs of near copies are compared.  All texts are made up for the test."""

from strata.llm import near_duplicates as module


def test_a_large_family_takes_few_comparisons(spark, monkeypatch):
    size, compared, confirmed = 400, [], module._confirmed

    def counted(pairs, *rest):
        pairs = pairs.checkpoint()
        compared.append(pairs.count())
        return confirmed(pairs, *rest)

    monkeypatch.setattr(module, "_confirmed", counted)
    texts = [(i, " ".join(f"new{i}" if j == i % 100 else f"w{j}" for j in range(100))) for i in range(size)]
    got = module.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), words=4).collect()
    assert {r.component_id for r in got} == {0}
    assert sum(compared) < 4 * size
