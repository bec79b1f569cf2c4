"""SQL expression builders for word splitting, n-gram hashing, URL parsing and small constant lookup tables."""

from __future__ import annotations

import json
import string
import zlib
from collections.abc import Mapping
from typing import Any

from lossrank.functions.text import literal

# Regex character class body matching space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"\x20\x09-\x0D"


def let(body: str, **bindings: str) -> str:
    """Bind names in ``body`` to expressions that are evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def constant(value: Any, data_type: str) -> str:
    """Embed a nested Python value as a single constant in the query plan."""
    return (
        f"from_json({literal(json.dumps(value, separators=(',', ':')))}, '{data_type}')"
    )


def constant_lookup(key: str, mapping: Mapping[str, Any], value_type: str) -> str:
    """Look up a string ``key`` in a small mapping, returning null if it is missing.

    Spark map lookups are linear scans, so the mapping is hash-bucketed by key into many small maps.
    """
    buckets = [{} for _ in range(len(mapping) + 1)]
    for name, value in mapping.items():
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = value
    maps = constant(buckets, f"array<map<string,{value_type}>>")
    return f"try_element_at({maps}[int(crc32({key}) % {len(buckets)})], {key})"


def ascii_lower(text: str) -> str:
    """Lowercase only A-Z. Pure ASCII input uses ``lower``, which is equivalent there and much faster."""
    translated = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"if(octet_length({text}) = length({text}), lower({text}), {translated})"


def words(text: str) -> str:
    """Split text on ASCII whitespace. Null text produces an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'[^{WHITE_SPACE}]+', 0)"


def terms(text: str) -> str:
    """Extract lowercased alphanumeric terms. Null text produces an empty array."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{N}}]+', 0)"


def shingles(word_list: str, n: int, template: str = "{}") -> str:
    """Build space-joined word n-grams, applying ``template`` to each. Fewer than ``n`` words form one shingle."""
    shingle = f"concat_ws(' ', {', '.join(f'get({word_list}, _at + {offset})' for offset in range(n))})"
    starts = f"slice({word_list}, 1, greatest(size({word_list}) - {n - 1}, 1))"
    return f"transform({starts}, (_word, _at) -> {template.format(shingle)})"


def rolling_hashes(word_list: str, n: int) -> str:
    """Compute a 64-bit hash per word n-gram. Fewer than ``n`` words produce one hash, and an empty array none.

    The hash is a polynomial over GF(2) in the word hashes, so adding a word takes one shift and one XOR.
    All n-grams of a text are updated together, so each word is hashed only once.
    """
    update_hash = "(_hash, _next) -> shiftleft(_hash, 1) ^ coalesce(_next, 0L)"
    ngram_hashes = "slice(_hashes, 1, _runs)"
    for offset in range(1, n):
        ngram_hashes = f"zip_with({ngram_hashes}, slice(_hashes, {offset + 1}, _runs), {update_hash})"
    return let(
        ngram_hashes,
        _hashes=f"transform({word_list}, _word -> xxhash64(_word))",
        _runs=f"greatest(size(_hashes) - {n - 1}, 1)",
    )


def url_host(url: str) -> str:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return let(
        ascii_lower("_host"),
        _host=f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)', 1)",
    )


def url_path(url: str) -> str:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)', 1)"
