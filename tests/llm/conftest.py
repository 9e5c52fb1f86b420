import uuid

import pytest

from stockroom.session import shared_dir

# Made up for the tests: plain, repeated, empty, missing, very long and unusual texts.
WORDS = "the of and river stone paper window garden silver morning distant copper yellow harbour simple answer".split()
PROSE = " ".join(WORDS[(i * i + 3 * i) % 16] for i in range(120))
TEXTS = [PROSE, PROSE, PROSE.replace("river", "lake", 1), None, "", "   \n\n ", "One.", "x" * 3000, "a b " * 900,
         "Été 中文 \U0001f389 don't <|endoftext|> 12", "Shared line\n" + PROSE[::-1], " shared LINE \nown line"]


@pytest.fixture(scope="session")
def docs(spark):
    """Texts with ids, one row twice, one row without an id, and columns named as results are."""
    rows = [(i, t, "en", 0) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], None, None), (None, "no id here", "en", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_tokens int").repartition(3)


@pytest.fixture
def folder(spark):
    return f"{shared_dir(spark)}/tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def none(docs):
    return docs.where("false")
