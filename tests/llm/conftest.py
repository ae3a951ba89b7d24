import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
# Set before the session starts, so that Python workers find the library too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture()
def documents(spark):
    """Small invented documents: copies, near copies, odd and empty texts, a
    repeated row, a missing id, and an extra column named like an internal one."""
    words = [f"w{i}" for i in range(200)]
    base = " ".join(words[:120])
    rows = [
        (1, base), (2, base), (3, base.upper()), (4, base.replace("w7 ", "x ")), (5, " ".join(words[60:190])),
        (6, ""), (7, None), (8, "two words"), (9, "Two  words\n"), (10, "  \t\n"), (11, "é" * 3000 + " 😀 ▁ \x00"),
        (12, "a b c d e"), (12, "a b c d e"), (None, base), (13, "a b c d e f " * 4000),
    ]
    return spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, version string")
