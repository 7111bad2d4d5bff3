"""Encoded texts against the tokenizers library as it is."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.tokens import Encoder


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_the_library(spark, data_dir, tokenizer, name):
    encoder, plain, draw = Encoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name)), random.Random(4)
    texts = [r.text or "" for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("text").collect()]
    marks = ["<|endoftext|>", "<|startoftext|>", "<|END|>", " ", "\n", "a", "b's", "É", "中", ".", "<|", "|>", "7", "\0"]
    texts += ["".join(draw.choices(marks, k=12)) for _ in range(500)] + ["a <|endoftext|> b", "<|endoftext|>", ""]
    for text in texts:
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == want, text[:80]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_marks_reuse_the_known_word(tokenizer, name, monkeypatch):
    encoder, plain, whole = Encoder(tokenizer(name)), Tokenizer.from_file(tokenizer(name)), []
    monkeypatch.setattr(encoder, "whole", lambda text, encode=encoder.whole: whole.append(text) or encode(text))
    text = "word word*** WORD$$ Word?! word's.) don't!' (word) é++ 7%% word***"
    assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert not {"word***", " word***", "WORD$$", " WORD$$", "Word?!", " Word?!"} & set(whole)
