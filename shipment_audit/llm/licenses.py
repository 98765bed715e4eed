"""Find licence notices in texts and judge how freely the texts may be reused.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over a text's words.  What follows an identifier tag is a licence expression
(`MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)`), which a shunting-yard
parser evaluates.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shipment_audit.llm.batches import map_texts

#: Phrases that are counted as places, with their labels.
NOTICES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further phrases that only add a label.
MORE_NOTICES = {
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"
#: How freely a text under each licence family may be reused: 1 without conditions that matter, 0 not at all.
FREEDOM = {
    "0bsd": 1.0, "unlicense": 1.0, "cc0": 1.0, "public-domain": 1.0,
    "mit": 0.9, "bsd": 0.9, "isc": 0.9, "zlib": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "lgpl": 0.5, "epl": 0.5, "gpl": 0.3, "agpl": 0.2,
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "proprietary": 0.0, "reserved": 0.0,
}
UNKNOWN = 0.5
BINDING = {"OR": 1, "AND": 2, "WITH": 3}

#: Maps ASCII capitals to small letters and every other ASCII character but letters and digits to a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
SYMBOLS = re.compile(r"[ \t]*([a-z0-9.+-]+|[()])", re.IGNORECASE)
TAG_TEXT = re.compile(r"spdx-license-identifier:", re.IGNORECASE)


def family(identifier: str) -> str:
    """The family of a licence identifier: `GPL-2.0-only` is `gpl`; unknown identifiers stay whole."""
    parts = identifier.lower().rstrip("+").split("-")
    for size in range(len(parts), 0, -1):
        if (name := "-".join(parts[:size])) in FREEDOM:
            return name
    return identifier.lower()


def read_expression(text: str, start: int = 0) -> tuple[set[str], float] | None:
    """Evaluate the licence expression that begins at `start`: its families and its freedom.

    OR lets the reader choose the freer side, AND binds to both, and an
    exception added by WITH lifts half of the licence's conditions.  The
    longest valid expression counts; None if there is none.
    """
    output: list[tuple[set[str], float]] = []
    waiting: list[str] = []
    best = None

    def apply(operator: str, values: list[tuple[set[str], float]]) -> None:
        (right_names, right), (left_names, left) = values.pop(), values.pop()
        if operator == "WITH":
            values.append((left_names, left + (1 - left) / 2))
        else:
            values.append((left_names | right_names, max(left, right) if operator == "OR" else min(left, right)))

    wants_value = True
    while found := SYMBOLS.match(text, start):
        symbol, start = found[1], found.end()
        if wants_value:
            if symbol == "(":
                waiting.append(symbol)
                continue
            if symbol == ")" or symbol in BINDING:
                break
            name = family(symbol)
            output.append(({name}, FREEDOM.get(name, UNKNOWN)))
            wants_value = False
        elif symbol == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop(), output)
            if not waiting:
                break
            waiting.pop()
        elif symbol in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[symbol]:
                apply(waiting.pop(), output)
            waiting.append(symbol)
            wants_value = True
        else:
            break
        if not wants_value and "(" not in waiting:
            values = list(output)
            for operator in reversed(waiting):
                apply(operator, values)
            best = values[0]
    return best


@cache
def automaton() -> ahocorasick.Automaton:
    """All phrases, each between two spaces so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in [*NOTICES, *MORE_NOTICES, TAG]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
    """Words, places of the counted notices, first and last start, their labels, all labels, freedom.

    Words are runs of letters, digits and non-ASCII characters.  Freedom is
    the lowest of what the text's statements grant, and 0.5 without any.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, freedom, tagged = [], set(), set(), [], False
    place = word = 0  # a place in `joined`, and the words that begin before it
    for end, phrase in automaton().iter(joined):
        if phrase == TAG:
            tagged = True
            continue
        label = NOTICES.get(phrase) or MORE_NOTICES[phrase]
        if phrase in NOTICES:
            start = end - len(phrase)
            word += joined.count(" ", place, start) - joined.count(" ", start, place)
            place = start
            starts.append(word - 1)
            base.add(label)
        labels.add(label)
        freedom.append(FREEDOM[label])
    for tag in TAG_TEXT.finditer(text) if tagged else ():
        if found := read_expression(text, tag.end()):
            labels |= found[0]
            freedom.append(found[1])
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(labels), min(freedom, default=UNKNOWN)


def scan_documents(docs: DataFrame) -> DataFrame:
    """Scan every whole text for licence notices; one row for each input row.

    Returns doc_id, n_words, n_notices, first_word and last_word (word
    positions from 0, null without notices), notices and labels (sorted lists
    of distinct labels) and freedom.  A null text counts as empty.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    words, label_list = pa.int64(), pa.list_(pa.string())
    columns = [("n_words", words), ("n_notices", words), ("first_word", words), ("last_word", words), ("notices", label_list), ("labels", label_list), ("freedom", pa.float64())]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [scan(t) for t in batch.column("text").to_pylist()]
        found = [pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(columns)]
        return pa.record_batch([batch.column("doc_id"), *found], ["doc_id", *(name for name, _ in columns)])

    schema = f"doc_id {kind}, n_words bigint, n_notices bigint, first_word bigint, last_word bigint, notices array<string>, labels array<string>, freedom double"
    return map_texts(docs.select("doc_id", "text"), run, schema)
