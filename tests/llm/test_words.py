from hypothesis import given
from hypothesis import strategies as st

from studytrail.llm.words import Words, word_array
from tests.llm.support import plain_words
from tests.support import make_df

TEXTS = st.lists(
    st.text("aB1é学 ,\n\x00", max_size=40) | st.text("aA", max_size=40), max_size=8
)


@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    words = Words.of([text.encode() for text in texts])
    expected = [plain_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))

    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(flat_words, hashes, strict=True)))
        == len(set(flat_words))
        == len(set(hashes))
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = [b"a" * offset + b"b" + b"a" * (59 - offset) for offset in range(60)]
    assert len(set(Words.of(variants).hashes().tolist())) == 60


def test_spark_tokenization_matches_reference(spark):
    text = "".join(
        f"Ab{chr(code)}" for code in [*range(300), 0x130, 0x2028, 0x3000, 0x1F600]
    )
    actual = (
        make_df(spark, "text string", [(text,)]).select(word_array("text")).first()[0]
    )
    assert [word.encode() for word in actual] == plain_words(text)
