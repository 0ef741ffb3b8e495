"""SentencePiece model files: pieces, scores and how text is split before they apply."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"
_NORMAL, _USER_DEFINED, _BYTE = 1, 4, 6
_UNIGRAM, _BPE = 1, 2


@dataclass
class PieceModel:
    """Pieces that can match text, with ids and scores; byte pieces; and the text settings of the model."""

    pieces: list[str]
    ids: np.ndarray
    scores: np.ndarray
    surfaces: list[bytes]
    byte_ids: list[int] | None
    unknown_id: int
    ranked: bool
    blank_first: bool
    pattern: re.Pattern

    def words(self, text: str | None) -> list[str]:
        """Stretches of text that no piece crosses; joined, they are the text with blanks marked."""
        if not text:
            return []
        marked = text.replace(" ", BLANK)
        return self.pattern.findall(BLANK + marked if self.blank_first else marked)


def load(path: str | None = None) -> PieceModel:
    """Read a .model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Models that rewrite text before it is split aren't supported and raise ValueError.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return parse(file.read())


def parse(content: bytes) -> PieceModel:
    proto = sentencepiece_model_pb2.ModelProto.FromString(content)
    rules, kind = proto.normalizer_spec, proto.trainer_spec.model_type
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("the model rewrites text before splitting it")
    if kind not in (_UNIGRAM, _BPE):
        raise ValueError("neither a unigram nor a BPE model")
    usable = [at for at, piece in enumerate(proto.pieces) if piece.type in (_NORMAL, _USER_DEFINED)]
    pieces = [proto.pieces[at].piece for at in usable]
    bytewise = {int(p.piece[3:5], 16): at for at, p in enumerate(proto.pieces) if p.type == _BYTE}
    surfaces = [p.piece.replace(BLANK, " ").encode() if p.type in (_NORMAL, _USER_DEFINED) else b"" for p in proto.pieces]
    for value, at in bytewise.items():
        surfaces[at] = bytes([value])
    unknown = next((at for at, p in enumerate(proto.pieces) if p.type == 2), 0)
    surfaces[unknown] = " ⁇ ".encode()
    crossed = any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in pieces)
    return PieceModel(
        pieces, np.array(usable), np.array([proto.pieces[at].score for at in usable]), surfaces,
        [bytewise[value] for value in range(256)] if proto.trainer_spec.byte_fallback else None, unknown,
        kind == _BPE, rules.add_dummy_prefix, re.compile("(?s).+" if crossed else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+"))
