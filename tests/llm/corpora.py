"""Small synthetic corpora and helpers for tests."""

import random

import pyarrow as pa

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "  two   spaces\n\nand  lines \n",
    "ÄÖÜ ß İstanbul ǅ 東京タワー 🦀🦀 é ﬁ",
    "no  break  space\u0085 next\x1c \x1f line　 end",
    "nul \0 inside ▁mark▁▁ <s> </s> <unk> <0x41> <|endoftext|> it's 12,345.6",
    "!!! ??? 1234 ...",
    "a" * 3_000,
    " " * 70 + "indented",
]

_INTERNAL_COLUMN_NAMES = """doc_key digest count keeper kept keep_id fingerprint component score accepted
    label weight row block start anchor place terms n_words ids decoded toxic lang_pred _range"""


def generate_unique_text(seed, num_words, alphabet="abcdefghijklmnop"):
    """Generate random words that are effectively unique to the given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def generate_repetitive_text(rng, num_words, vocabulary="abc"):
    """Generate text from a small vocabulary so that n-grams repeat."""
    return " ".join(rng.choices(vocabulary, k=num_words))


def with_conflicting_columns(docs_df):
    """Add columns that collide with operators' internal names, plus one with a dotted name."""
    return docs_df.selectExpr(
        "*", *(f"'own' AS {name}" for name in _INTERNAL_COLUMN_NAMES.split()), "1 `a.b`"
    )


def to_string_array(*texts):
    return pa.array([text or "" for text in texts], pa.string())


def words_of(text, lower_case=False):
    """Split text on ASCII whitespace and return the words as bytes."""
    content = (text or "").encode()
    return (content.lower() if lower_case else content).split()


def collect_by_id(df, *columns):
    """Map each `doc_id` to its column value (a tuple for multiple columns). IDs must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    component_by_node = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += neighbours[node]
    return component_by_node
