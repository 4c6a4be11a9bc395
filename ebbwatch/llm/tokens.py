"""Compute token counts and ids that match the ``tokenizers`` library, with far fewer BPE merges.

Most pre-tokens in a text are themselves vocabulary entries. That does not guarantee they encode to
a single token, because the merge rules may never produce the entry. Each entry is therefore encoded
once before the job, and only those that yield a single token skip the merge step.
"""

import os
import re
import string
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from ebbwatch.llm.arrays import from_binary_array, list_sums, to_binary_array
from ebbwatch.llm.batches import iter_text_slices

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHE_BYTES = 96 * 1024 * 1024

_CACHE_ENTRY_BYTES = 150
# Bytes that can start a whitespace character in UTF-8.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]
_PROBE_TEXT = (
    "It's 12.5%  of the  Café's\n\n menu, isn't it?! \t İ ΟΔΟΣ é 漢字 a-b  c . of the "
)


def resolve_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def build_single_token_lookup(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that the model encodes as a single token to that token's id."""
    model, lookup = tokenizer.model, {}
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        pre_token = entry.removesuffix(model.end_of_word_suffix or "")
        if len(tokens := model.tokenize(pre_token)) == 1:
            lookup[pre_token] = tokens[0].id
    return lookup


def pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise a text that contains no added tokens and split it into pre-tokens."""
    normalised = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
    ]


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map a leading space and each Latin letter to its pre-tokenized form in an alphabetic word.

    Returns an empty mapping if the tokenizer does not transform such words letter by letter.
    """
    pre_tokens_by_letter = {
        letter: pre_tokenize(tokenizer, letter) for letter in _LATIN_LETTERS
    }
    mapping = {
        letter: pre_tokens[0]
        for letter, pre_tokens in pre_tokens_by_letter.items()
        if len(pre_tokens) == 1
    }
    probe_words = [
        f"{prefix}{char}{char}a{char}A{char}"
        for char in mapping
        for prefix in ("", " ")
    ] + ["".join(mapping)]
    mapping[" "] = "".join(pre_tokenize(tokenizer, " "))
    table = str.maketrans(mapping)
    return (
        mapping
        if all(
            pre_tokenize(tokenizer, word) == [word.translate(table)]
            for word in probe_words
        )
        else {}
    )


def _find_word_boundary_bytes(
    tokenizer: Tokenizer, added_tokens: list[str]
) -> list[int]:
    """Return the punctuation bytes that start a new pre-token after a letter."""
    return [
        ord(char)
        for char in set(string.punctuation + "\n").difference(*added_tokens)
        if pre_tokenize(tokenizer, f"a{char}b")[1:]
        == pre_tokenize(tokenizer, f"{char}b")
    ]


class CachingEncoder:
    """Encodes batches of texts within a single worker.

    Texts are split into fragments before a word's leading space and its trailing punctuation,
    boundaries that no pre-token crosses. Each distinct fragment is encoded once and cached, up to
    the cache size limit.
    """

    def __init__(self, definition: str, single_token_lookup: dict[str, int]) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._merge = tokenizer.model.tokenize
        self._whole_tokens = single_token_lookup
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._find_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).search
        self._ends_word = np.isin(
            np.arange(256), _find_word_boundary_bytes(tokenizer, added_tokens)
        )
        letter_mapping = _build_letter_mapping(tokenizer)
        self._forms = str.maketrans(letter_mapping)
        letters = "".join(letter_mapping).strip()
        self._is_plain_word = re.compile(
            f" ?[{letters}]+" if letters else "(?!)"
        ).fullmatch
        self._memo: dict[bytes, bytes] = {}
        self._room = MAX_CACHE_BYTES

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        encoded, indices, offsets = self._fragments(texts)
        return list_sums(pc.binary_length(encoded).to_numpy()[indices], offsets) // 4

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        encoded, indices, offsets = self._fragments(texts)
        ids, fragment_offsets = from_binary_array(encoded.take(indices), np.uint32)
        return ids, fragment_offsets[offsets]

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the packed ids per distinct fragment, the dictionary indices and text offsets."""
        content, text_offsets = from_binary_array(texts, np.uint8)
        space_positions = np.flatnonzero(content[:-1] == ord(" "))
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[
            space_positions[~_IS_WHITESPACE_LEAD_BYTE[content[space_positions + 1]]]
        ] = True
        punct_positions = 1 + np.flatnonzero(self._ends_word.take(content[1:]))
        is_boundary[punct_positions[_IS_LETTER[content[punct_positions - 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = pc.dictionary_encode(to_binary_array(content, boundaries))
        get_cached = self._memo.get
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        encoded = pa.array(
            [get_cached(fragment) or self._encode(fragment) for fragment in distinct],
            pa.large_binary(),
        )
        return (
            encoded,
            fragments.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def _encode(self, fragment: bytes) -> bytes:
        text = fragment.decode(errors="replace")
        if self._find_added(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        elif self._is_plain_word(text):
            ids = self._ids_of(text.translate(self._forms))
        else:
            ids = [
                token_id
                for pre_token in pre_tokenize(self._tokenizer, text)
                for token_id in self._ids_of(pre_token)
            ]
        packed = array("I", ids).tobytes()
        if (
            entry_bytes := _CACHE_ENTRY_BYTES + len(fragment) + len(packed)
        ) <= self._room:
            self._memo[fragment] = packed
            self._room -= entry_bytes
        return packed

    def _ids_of(self, pre_token: str) -> list[int]:
        """Return a pre-token's ids, skipping BPE merges if it is in the single-token lookup."""
        token_id = self._whole_tokens.get(pre_token)
        return (
            [token.id for token in self._merge(pre_token)]
            if token_id is None
            else [token_id]
        )


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A BPE tokenizer and its single-token lookup, broadcast once to each executor."""

    broadcast: Broadcast

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        worker_state = self.broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(*worker_state["parts"])
        return worker_state["encoder"]

    def count(self, text: Column | str) -> Column:
        """Return the token count of ``text``, or 0 if it is null."""

        @F.arrow_udf("long")
        def token_count(texts: pa.Array) -> pa.Array:
            counts = np.empty(len(texts), np.int64)
            for chunk in iter_text_slices(texts):
                counts[chunk] = self.encoder().counts(texts[chunk])
            return pa.array(counts)

        return token_count(text)


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Load and broadcast a ``tokenizers`` JSON file, which only needs to exist on the driver."""
    encoder_args = _prepare_tokenizer(Path(path).read_text(encoding="utf-8"))
    return BroadcastTokenizer(spark.sparkContext.broadcast({"parts": encoder_args}))


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` per row, without a shuffle.

    No special tokens are added, and texts are never truncated or padded. A special token's literal
    string within a text counts as that token. Null text is treated as empty. Rows with a null or
    duplicate id are counted like any other. Other columns are ignored, and empty input returns no
    rows.
    """
    n_tokens = broadcast_tokenizer(docs.sparkSession, tokenizer_path).count("text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))


@lru_cache(maxsize=4)
def _prepare_tokenizer(definition: str) -> tuple[str, dict[str, int]]:
    """Validate that the tokenizer supports fragment encoding and build its single-token lookup."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not isinstance(tokenizer.model, BPE) or tokenizer.model.dropout:
        raise ValueError("the tokenizer must be a BPE without dropout")
    for added_token in tokenizer.get_added_tokens_decoder().values():
        depends_on_context = (
            added_token.lstrip or added_token.rstrip or " " in added_token.content
        )
        if depends_on_context or (added_token.normalized and tokenizer.normalizer):
            raise ValueError(
                f"the added token {added_token.content!r} must match just as it is written"
            )
    encoder_args = tokenizer.to_str(), build_single_token_lookup(tokenizer)
    if tokenizer.pre_tokenizer:
        probe_ids, _ = CachingEncoder(*encoder_args).ids(pa.array([_PROBE_TEXT]))
        if (
            probe_ids.tolist()
            == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            return encoder_args
    raise ValueError(
        "the tokenizer must begin a new pre-token at the space before each word"
    )
