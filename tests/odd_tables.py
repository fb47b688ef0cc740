"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

import random
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wordspan.operators.text_search import MIN_PASSAGE_WORDS
from wordspan.sources.tables import TABLE_SCHEMAS

INT_MAX = 2**31 - 1
WORDS = [
    "the",
    "the",
    "the",
    "of",
    "of",
    "red",
    "fox",
    "go",
    "old",
    "wolf",
    "Red,",
    "FOX!",
    "42",
    "foxes",
]
LONG_WORD = "abcdefghijklmnopqrstuvwxyz" * 3

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array": pa.list_(
        pa.struct([("doc_id", pa.string()), ("positions", pa.list_(pa.int32()))])
    ),
}


def to_arrow_table(table_rows: list[tuple], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema. Posting lists are the only supported nested type."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in re.findall(r"(\w+) (\w+)", schema)
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in table_rows], arrow_schema
    )


def write(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def spelled(number: int) -> str:
    """Encode a number as a unique alphabetic word."""
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def rows(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    bodies = _generate_document_bodies(rng)
    queries = _generate_query_texts(rng)
    year_end = datetime(2023, 12, 31, 23, 59, tzinfo=timezone.utc)
    facets = [
        ["acme", "Acme ", "", None],
        ["law", "sport", None],
        [year_end, at(-100), None],
    ]
    labelled_doc_ids = [*list(bodies)[:30], "gone.txt"]
    return {
        "corpus_files": [
            (name, body, *map(rng.choice, facets)) for name, body in bodies.items()
        ],
        "documents": list(enumerate(bodies.values(), -2)),
        "phrase_queries": list(enumerate(queries)),
        "benchmark": list(enumerate(queries)),
        "file_changes": _generate_changes(rng, list(bodies)),
        "token_feed": _generate_token_feed(rng),
        "index_lines": _build_index_lines(),
        "index_entries": _build_index_entries(),
        "search_log": _generate_search_log(rng, queries),
        "relevance_labels": [
            (
                n,
                rng.randrange(-1, 25),
                rng.choice(labelled_doc_ids),
                rng.choice([0, 1, 2, 3, None]),
            )
            for n in range(400)
        ],
    }


def _generate_text(rng: random.Random, min_words: int, max_words: int) -> str:
    words = rng.choices(WORDS, k=rng.randint(min_words, max_words))
    return "".join(
        word + rng.choice([" ", " ", " ", "\n", "\r\n", " \t"]) for word in words
    )


def _generate_passage(start: int, stop: int) -> str:
    return " ".join(map(spelled, range(start, stop)))


def _generate_document_bodies(rng: random.Random) -> dict[str, str | None]:
    boundary_padding = "pad " * (MIN_PASSAGE_WORDS - 2)
    return {
        "empty.txt": "",
        "blank.txt": " \t\r\n",
        "unreadable.txt": None,
        "figures.txt": "12 3.4 --",
        "outer space.txt": "\n  red\x0bfox\x0cof the \n",
        "bom.txt": "\ufeffRed fox \u2028",
        "glued.txt": "red\xa0fox red\u2028fox red\x85fox re\x1fd \u212aelvin caf\xe9 \u0130 \U0001f98a red fox",
        "a+b%20c (1) [2] {3}*?.txt": "the red 7 fox, the red old fox",
        "\U0001f98a.txt": "red fox",
        "\uff21.txt": "red fox",
        "a,b.txt": "red fox",
        '"q".txt': "red fox",
        " lead.txt": "red fox",
        "two\nlines.txt": "red fox",
        ".hidden.txt": "red fox",
        "_x=y.txt": "red fox",
        "sub/file.txt": "red fox",
        "c:file.txt": "red fox",
        "upper.TXT": "red fox",
        "": "red fox",
        "spaces.txt": "red" + " " * 40_000 + "fox",
        "book.txt": f"{boundary_padding}the old red fox of the wolf {boundary_padding[20:]}red fox "
        + _generate_text(rng, 700, 700),
        "long words.txt": f"{LONG_WORD} {LONG_WORD[:40]}{LONG_WORD[41:]} {LONG_WORD[:22]} {LONG_WORD[3:22]}",
        "slips.txt": "lighthouse lighthouses lighthorse lightorse nighthouse lightshouse abcdefgh abcdefg bacdefgh",
        **{f"chant-{n}.txt": "go " * (40 + n) for n in range(3)},
        **{
            f"notice-{n}.txt": f"{_generate_passage(10 * n, 330 + 7 * n)} {n} red"
            for n in range(4)
        },
        **{f"note-{n}.txt": _generate_text(rng, 1, 25) for n in range(150)},
    }


def _generate_query_texts(rng: random.Random) -> list[str | None]:
    return [
        *[
            "red fox",
            "Red,\tFOX!",
            "the",
            "of the",
            "the the",
            "go go",
            "go " * 41,
            "red 42 fox",
            "fox red",
        ],
        *[
            None,
            "",
            "  ",
            "42",
            "4 2",
            " 7",
            "7 ",
            "\xa0",
            "unknownword",
            "red unknownword",
            "\u212aelvin",
        ],
        *[
            "the old red fox of the wolf",
            "pad the old",
            "- red - - fox -",
            "red fox 9",
            "chant lighthouse go",
        ],
        *[
            "red -fox OR wolf -old OR wolf -old",
            "OR OR red OR",
            "-red",
            "red -red",
            "red or-fox -OR",
            "x-OR red",
        ],
        *[
            "fo*",
            "*ox*",
            "r*d f**",
            "* red",
            "*o*o*",
            "th* the *e",
            "a*z*z*z",
            "light*s*",
            "f*42 red",
            "**",
        ],
        *[
            "lighthouse wolf",
            "lighthuose",
            "fx",
            "q",
            LONG_WORD[1:-1],
            "x" + LONG_WORD + "x",
            LONG_WORD[3:],
        ],
        *[
            LONG_WORD[:20],
            "zz" + LONG_WORD[3:22],
            "\U0001f98a" * 50,
            "\U0001f98a" * 50 + "a",
        ],
        f"{_generate_passage(40, 60)} fox {_generate_passage(100, 120)} {_generate_passage(200, 210)}",
        *(_generate_text(rng, 2, 9) for _ in range(30)),
    ]


def _generate_changes(rng: random.Random, file_names: list[str]) -> list[tuple]:
    changes = [
        (1, "bom.txt", True, None, at(5)),
        (2, "bom.txt", False, "late and older red fox", at(1)),
        (3, "glued.txt", True, None, at(2)),
        (4, "glued.txt", False, "restored red fox", at(3)),
        (6, "empty.txt", False, "the red fox wins the tie", at(4)),
        (5, "empty.txt", True, None, at(4)),
        (7, "never there.txt", True, None, at(4)),
        (8, "a,b.txt", False, None, at(6)),
        (9, "upper.TXT", False, " ", at(6)),
        (10, "new.txt", False, "", at(6)),
        (11, "spaces.txt", True, "a deletion with a red fox", at(7)),
    ]
    for change_id in range(20, 80):
        name = rng.choice([*file_names[-10:], *["busy.txt"] * 10])
        is_deleted = rng.random() < 0.2
        changes.append(
            (
                change_id,
                name,
                is_deleted,
                None if is_deleted else _generate_text(rng, 1, 20),
                at(rng.randrange(9)),
            )
        )
    return [(*change, at(50)) for change in changes + changes[::7]]


def _generate_token_feed(rng: random.Random) -> list[tuple]:
    tokens = [*WORDS, None, "", "red fox", " the"]
    boundary_positions = range(MIN_PASSAGE_WORDS - 20, MIN_PASSAGE_WORDS + 20)
    feed = [
        (f"scan-{n}", pos, rng.choice(tokens))
        for n in range(8)
        for pos in boundary_positions
        if rng.random() < 0.9
    ]
    feed += [
        ("smudged", rng.choice(boundary_positions), rng.choice(tokens))
        for _ in range(150)
    ]
    feed += [("far", INT_MAX - 1, "red"), ("far", INT_MAX, "fox"), *feed[::9]]
    return rng.sample(feed, len(feed))


def _build_index_lines() -> list[tuple]:
    lines = [
        ", 1, [(a, [2])]",
        "red, 2, [(a, [0, 7]), (b, [3])]",
        "red, 2, [(a, [0, 7]), (b, [3])]",
        "red, 2, [(a, [9, 0]), (b, [",
        '\x0b fox\t,  +4 ,  [( a ,  [ 1,8 ]), ("b", [4]), (f (1).txt, [007]), (a,b.txt, [1]), (" c", [5])] ',
        "fox, many, [(a, [10])]",
        "fox, 1.0, [(a, [10])]",
        f"fox, {INT_MAX + 1}, [(a, [10])]",
        f"fox, 1, [(a, [10]), (b, [{INT_MAX + 1}])]",
        "fox, 1, [(a, [10, ])]",
        "fox, 1, [(a, [1 0])]",
        "fox, 1, [(a,\n[10])]",
        f"the, -1, [(a, [{INT_MAX}]), (b, [-1])]",
        "Red, 1, [(c, [0])]",
        *["wolf, 0, []", "wolf, 0,", "wolf, 1", "wolf", "", " ", None],
    ]
    other_rows = [
        (2, "only a bad line"),
        (3, "red, 1, [(z, [0])]"),
        (3, "fox, 1, [(z, [1])]"),
        (7, None),
    ]
    return [(1, line) for line in lines] + other_rows


def _build_index_entries() -> list[tuple]:
    return [
        (1, "", 1, [("a", [2])]),
        (
            1,
            "red",
            9,
            [
                ("b", [3]),
                ("a", [7, 0, 7]),
                None,
                ("a", [None, -2]),
                (None, [1]),
                ("c", None),
            ],
        ),
        (1, "fox", 3, [("a", [-1, 1, None, 8]), ("b", []), ("c", [None])]),
        (1, "of", 2, [("a", [1, INT_MAX]), ("d", [0])]),
        (1, "the", 2, [("a", [INT_MAX - 1]), ("d", [1, 2])]),
        (1, "The", 1, [("b", [0])]),
        (1, "wolf", 0, []),
        (2, "go", 2, [("d", [0, 1, 2]), ("e", [5])]),
        (2, "red", 1, [("a", [])]),
        (4, "", 1, [("\U0001f98a", [3])]),
        (
            4,
            "red",
            5,
            [
                ("", [0]),
                (" x", [0]),
                ("a,b", [0]),
                ("\uff21", [0]),
                ("\U0001f98a", [0]),
            ],
        ),
        (4, "fox", 2, [('"q"', [1]), ("x\ny", [1])]),
        (4, "a,b", 1, [("e", [0])]),
        (4, "red fox", 1, [("e", [1])]),
        (4, "go\n", 1, [("e", [2])]),
        (5, "old", 1, [("e", [])]),
        (7, "red", 1, [("g", [0])]),
    ]


def _generate_search_log(rng: random.Random, queries: list[str | None]) -> list[tuple]:
    stores = ["text", "text", "collection", "collection", None]
    latencies = [
        0.0,
        -3.0,
        float("nan"),
        float("inf"),
        None,
        *(rng.uniform(1, 900) for _ in range(20)),
    ]
    texts = queries * 2 + ["red fox"] * 90
    log = [
        (
            n,
            text,
            rng.choice(stores),
            rng.choice(latencies),
            at(rng.choice([-0.5, 4, 5, rng.uniform(0, 30)])),
            at(50),
        )
        for n, text in enumerate(texts)
    ]
    return log + log[::11]
