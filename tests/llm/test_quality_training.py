"""Where the quality model is fitted.  All texts are made up for the test."""

import tracemalloc

from strata.llm.quality import train_quality


def test_the_session_process_holds_only_the_model(spark):
    texts = [(i, " ".join(f"w{i * j}" for j in range(1, 5000))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(8).checkpoint()
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, quality int").checkpoint()
    del texts
    tracemalloc.start()
    try:
        model = train_quality(docs, labels)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.bias != 0 and most < 8 * (model.weights.nbytes + model.factors.nbytes)
