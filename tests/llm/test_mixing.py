import math
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import frames, mixing
from orderflow.llm.mixing import mix_sources, poisson_quantiles, replicate
from tests.llm.corpus import documents, random_text
from tests.support import row_multiset

SOURCES = {"web": 3000, "books": 900, None: 96, "rare": 4}
ROWS = [
    (doc_id, "nine byte", "en", source)
    for source, count in SOURCES.items()
    for doc_id in range(count)
]


@pytest.mark.parametrize("mean", [0.01, 1.0, 7.5, 5000.0])
def test_quantiles_invert_poisson_cdf(mean):
    probabilities = (np.arange(1000) + 0.5) / 1000
    cdf = np.cumsum(
        [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(6000)]
    )
    assert poisson_quantiles(probabilities, mean).tolist() == [
        (cdf <= p).sum() for p in probabilities
    ]


def test_source_proportions_match_weights_and_output_is_globally_ordered(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "PARTITION_BYTES", 20_000)
    copies = replicate(
        documents(spark, ROWS), {"web": 1, None: 2, "rare": 1, "absent": 9}, epochs=2
    ).collect()
    proportions = {
        source: count / 8000
        for source, count in Counter(copy.row.source for copy in copies).items()
    }
    assert proportions == pytest.approx(
        {"web": 0.25, None: 0.5, "rare": 0.25}, abs=0.025
    )
    assert [copy.position for copy in copies] == sorted(
        {copy.position for copy in copies}
    )
    assert {copy.row.source for copy in copies[:60]} == proportions.keys()
    copy_indices = sorted(
        copy["copy"]
        for copy in copies
        if (copy.row.source, copy.row.doc_id) == ("rare", 0)
    )
    assert copy_indices == list(range(len(copy_indices)))


def test_result_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, monkeypatch
):
    docs_df = documents(spark, ROWS)
    mixed_rows = mix_sources(docs_df).collect()
    weights = {source: math.sqrt(count) for source, count in SOURCES.items()}
    for source, count in Counter(row.source for row in mixed_rows).items():
        assert abs(
            count - (mean := 4000 * weights[source] / sum(weights.values()))
        ) < 4 * math.sqrt(mean)
    assert mix_sources(docs_df, seed=1).collect() != mixed_rows
    monkeypatch.setattr(mixing, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 500)
    assert mix_sources(docs_df.repartition(3)).collect() == mixed_rows


def test_edge_case_rows_are_copied_unchanged(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(1, 50_000)),
    ]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, epochs=12)
    assert (
        mixed_df.columns == docs_df.columns
        and row_multiset(mixed_df).keys() == row_multiset(docs_df).keys()
    )
    assert (
        mix_sources(docs_df, {"other": 1}).collect()
        == mix_sources(documents(spark, [])).collect()
        == []
    )
