import pytest

# Invented rows with the odd cases every corpus operator must take: nulls, empty text, repeated
# rows, non-ASCII text and columns named like those of the operators' results.
BASE = "The quick brown fox jumps over the lazy dog near the old river bank while seven grey geese watch from the far side".split()


@pytest.fixture(scope="session")
def corpus(spark):
    long_text = " ".join(BASE + [f"w{i}" for i in range(120)])
    texts = [
        long_text,
        long_text,
        "start " + long_text + " end",
        long_text.upper(),
        " ".join(f"é{i}ü" for i in range(60)),
        "a " * 200,
        "",
        None,
        "one",
        "line one\nline one\nline one\nthen something else entirely",
        "### $$$ %%% &&& ||| ### $$$ %%% &&& |||",
        "tail " + " ".join(f"w{i}" for i in range(60, 110)),
    ]
    rows = [(i, text, None if i == 4 else "en", None if i in (5, 9) else f"s{i % 3}", "x", 1, 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string, size int, band int")


@pytest.fixture(scope="session")
def no_rows(corpus):
    return corpus.where("false")
