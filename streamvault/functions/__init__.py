"""Column functions: hash keys, fingerprints, text forms and payload parsing."""

from streamvault.functions.hashing import SEP, hash_diff, hash_key, link_hash_key, text_form
from streamvault.functions.payload import JSON_OPTIONS, parse_payload, utf8_text

__all__ = [
    "SEP",
    "JSON_OPTIONS",
    "hash_diff",
    "hash_key",
    "link_hash_key",
    "parse_payload",
    "text_form",
    "utf8_text",
]
