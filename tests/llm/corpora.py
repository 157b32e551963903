"""Small synthetic test corpora built from randomly generated words."""

import random

from lakeway.llm.arrays import CHUNK_BYTES

SYLLABLES = {
    "aa": "ka lo mi ta su re no vi pa de ku sha".split(),
    "bb": "brü sch ßen zog würf ung keit pfl äch ter".split(),
    "cc": "éau oix què çon lle èr vou gné ête aie".split(),
}


def generate_words(count, seed, language="aa"):
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(count)
    ]


def generate_text(word_count, seed, language="aa"):
    return " ".join(generate_words(word_count, seed, language))


def replace_random_words(text, count, seed):
    """Return ``text`` with ``count`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"w{rng.getrandbits(32):x}"
    return " ".join(words)


LONG_TEXT = "\n".join(
    generate_text(60, f"long {line}") for line in range(CHUNK_BYTES // 350)
)

# Null, empty, blank, duplicate and very long texts; null and duplicate IDs; unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n "),
    (4, generate_text(40, "twice")),
    (4, generate_text(40, "twice")),
    (5, generate_text(30, "one id")),
    (5, generate_text(30, "same id")),
    (None, generate_text(35, "no id")),
    (None, None),
    (-7, "\x00 nul\x00   😀 ÉÉ 日本語   x"),
    (2**62, LONG_TEXT),
]

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash partition position ids start length offset score predicted lang_pred kept n_words license licenses "
    "contaminated item_ids item_id line row vertex component_id n_shingles removed_lines size label window"
).split()


def corpus(spark, rows, partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text`` from a list of pairs or a dict."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), "doc_id bigint, text string"
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def create_edge_case_corpus(spark):
    return with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))
