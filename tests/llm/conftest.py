import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table of (doc_id, text), with columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", 0, 1) for i, text in rows],
            "doc_id long, text string, lang string, component_id int, kept int",
        ).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts with nulls, blanks, copies, near copies and one very long text."""
    words = [f"w{i * i % 97}x{i}" for i in range(400)]
    base = " ".join(words[:120])
    return [
        (1, base), (2, base), (3, base.replace("w1x1 ", "other ")), (4, base.upper()), (5, None), (6, ""),
        (7, " \n\t "), (8, "one"), (9, "one"), (10, "two words"), (11, "é ß 中文 \U0001f600"),
        (12, " ".join(words[200:300] + words[:70])), (13, "\n".join(words[150:390])), (14, " ".join(words) * 60),
        (15, base + " end"), (16, " ".join(words[20:75])), (17, "one  "), (18, "1 2 3 ### $$$"),
    ]
