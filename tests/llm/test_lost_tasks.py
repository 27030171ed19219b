"""Check that results are unchanged when tasks fail after processing, as on executor loss."""

from random import Random

import pytest
from pyspark import TaskContext

from tests.llm.support import documents, generate_words
from tests.llm.test_packing import count_gapless_sequences
from tests.support import assert_same_rows, collect_records
from velolake.llm import queries
from velolake.llm.mixing import mix_sources, assign_cyclic_weights
from velolake.llm.near_duplicates import near_duplicate_classes
from velolake.llm.packing import pack_pieces
from velolake.llm.repeated_passages import remove_repeated_passages


@pytest.fixture
def docs(spark):
    texts = [" ".join(generate_words(Random(i % 25), 60 + i)) for i in range(60)]
    return documents(spark, texts, sources=[*"abc"] * 20)


def inject_task_failure(df):
    def fail_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a failure that is made up for the test")

    return df.mapInArrow(fail_after_last_batch, df.schema)


def mix(docs):
    return mix_sources(docs, assign_cyclic_weights(docs, [5, 2, 1]))


@pytest.mark.parametrize(
    "operator", [mix, near_duplicate_classes, remove_repeated_passages]
)
def test_task_retries_do_not_change_result(docs, operator):
    assert_same_rows(operator(inject_task_failure(docs)), operator(docs))


def test_packs_each_chunk_exactly_once_despite_task_retries(docs):
    chunks = queries.build_training_chunks(docs)
    packed = pack_pieces(inject_task_failure(chunks), 2048)
    assert_same_rows(packed.select(chunks.columns), chunks)
    count_gapless_sequences(collect_records(packed), 2048)
