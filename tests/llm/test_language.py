import random

from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.language import (
    LANE_BYTES,
    LanguageModel,
    SuffixAutomaton,
    fit_languages,
    identify_languages,
)
from tests.compare import assert_rows
from tests.llm.corpora import documents, with_conflicting_columns

# Syllables for each synthetic language. The first two languages share an alphabet.
SYLLABLES = {
    "ka": "ka ti mo ru",
    "ak": "ak it om ur",
    "жи": "жи да но",
    "語": "語 日 本",
}


def _generate_text(lang, seed, num_words=30):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=2)) for _ in range(num_words)
    )


def _greedy_phrases(text, reference):
    phrase_count, phrase = 0, b""
    for offset, byte in enumerate(text):
        phrase += bytes([byte])
        if offset % LANE_BYTES == 0 or phrase not in reference:
            phrase_count = phrase_count + 1
            phrase = bytes([byte])
    return phrase_count


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.text("abé", min_size=1, max_size=80),
    st.lists(st.text("abcé", max_size=60), min_size=1, max_size=4),
)
def test_phrase_counts_match_naive_search(reference, texts):
    encoded = [text.encode() * 9 for text in texts]
    (actual,) = LanguageModel(
        {"": SuffixAutomaton.build(reference.encode())}
    ).count_phrases(encoded)
    assert actual.tolist() == [
        _greedy_phrases(text, reference.encode()) for text in encoded
    ]


def test_identifies_language_of_held_out_texts(spark):
    training_rows = [
        (n, _generate_text(lang, n), lang)
        for lang in SYLLABLES
        for n in range(40 if lang == "ka" else 6)
    ]
    invalid_rows = [
        (None, _generate_text("ka", 0), None),
        (None, None, "none"),
        (None, "123", "digits"),
    ]
    model = fit_languages(
        with_conflicting_columns(
            documents(spark, training_rows + training_rows[:1] * 50 + invalid_rows),
            "draw place",
        ),
        20,
    )
    assert list(model.automata) == sorted(SYLLABLES)

    cases = {
        _generate_text(lang, seed, 12): lang
        for lang in SYLLABLES
        for seed in range(100, 110)
    }
    cases[_generate_text("жи", 0).upper().replace(" ", "!! ")] = "жи"
    cases[f"{_generate_text('ka', 0, 20_000)} {_generate_text('ak', 0, 80_000)}"] = "ak"
    cases |= dict.fromkeys([None, "", " 12 🙂\n", "́"], "und")
    docs = with_conflicting_columns(
        documents(
            spark,
            [(doc_id, text, "misleading") for doc_id, text in enumerate(cases)] * 2,
        ),
        "found score",
    )
    actual = identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score)"
    )
    assert_rows(
        actual,
        [
            (doc_id, lang, float(lang != "und"))
            for doc_id, lang in enumerate(cases.values())
        ]
        * 2,
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, [(None, "same", "b"), (None, "same", "a")])
    for training_docs, expected in ((docs, ("a", 0.5)), (docs.limit(0), ("und", 0.0))):
        assert_rows(
            identify_languages(docs, fit_languages(training_docs)).select(
                "lang_pred", "score"
            ),
            [expected] * 2,
        )
