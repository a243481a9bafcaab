import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm.arrays import to_list_array, lengths_to_offsets
from ratelake.llm.tasks import rebatch_by_text_size
from ratelake.llm.tokens import Encoder, get_encoder, read_tokenizer
from ratelake.llm.words import WordCache
from tests.llm import brute_force

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　'sAΣİéà́漢😀7.,!",
    "  ",
    "ll",
    "word",
    " Word",
    " Ñß",
    "Жё",
]
FRAGMENTS += ["<|endoftext|>", "<|end"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
    max_size=5,
)


def split_ids(ids):
    return [
        ids.values[start:stop].tolist()
        for start, stop in zip(ids.bounds, ids.bounds[1:])
    ]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(any_tokenizer, texts):
    encoder = get_encoder(read_tokenizer(any_tokenizer))
    assert encoder._memo is not None
    ids = encoder.encode(pa.array(["skipped", *texts], pa.string()).slice(1))
    assert split_ids(ids) == [
        brute_force.token_ids(any_tokenizer, text) for text in texts
    ]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(byte_tokenizer):
    tokenizer_config = json.loads(read_tokenizer(byte_tokenizer))
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(tokenizer_config))
    text = "one\ntwo"
    assert split_ids(encoder.encode(pa.array([text, None]))) == [
        encoder.tokenizer.encode(text).ids,
        [],
    ]


def test_word_cache_reuses_results_and_evicts_when_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words.to_pylist())
        return to_list_array(
            pa.array(map(len, words.to_pylist()), pa.int64()),
            lengths_to_offsets([1] * len(words)),
        )

    cache = WordCache(compute_lengths, max_bytes=150)
    for words in ([b"a", b"bb", b"a"], [b"bb", b"ccc"], [b"x" * 100], [b"a"]):
        values, indices = cache.look_up(pa.array(words, pa.large_binary()))
        assert values.take(indices).to_pylist() == [[len(word)] for word in words]
    assert computed_words == [b"a", b"bb", b"ccc", b"x" * 100, b"a"]


def test_rebatching_is_independent_of_input_batch_size():
    texts = pa.table({"text": ["x" * (37 * n % 500) for n in range(60)] + [None]})
    rebatched = [
        [
            batch.to_pydict()["text"]
            for batch in rebatch_by_text_size(texts.to_batches(batch_size), 1000)
        ]
        for batch_size in (1, 7, 100)
    ]
    assert rebatched[0] == rebatched[1] == rebatched[2]
    assert sum(rebatched[0], []) == texts["text"].to_pylist()
    assert max(sum(map(len, batch[:-1])) for batch in rebatched[0]) < 1000
