import random

import numpy as np

from leadfunnel.llm.tokens import TextEncoder, vocabulary_path

# Pieces of made-up texts: blanks of all kinds, letters of several scripts, signs, contractions and a special token.
PIECES = [*"ab Z\n\n  ,.'s't$1é×÷ÿÀñ\t\r\x85\xa0¡\x00\x7f中ᙿ\u1680\u2003한😀ªµǅא\u0301", "<|endoftext|>", "'ll"]


def test_ids_equal_those_of_whole_texts_wherever_they_are_cut():
    draw = random.Random(5)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 30))) for _ in range(20_000)] + [None, ""]
    encoder = TextEncoder(vocabulary_path())
    whole = encoder.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [e.ids for e in whole]
    assert encoder.encode([None, ""]) == [b"", b""] and encoder.encode([]) == []


def test_a_word_is_encoded_once_whatever_sign_follows():
    encoder, seen = TextEncoder(vocabulary_path()), []
    encoded = encoder._encoded
    encoder._encoded = lambda texts: seen.extend(texts) or encoded(texts)
    encoder.encode(["a house", "a house! a house? a house; a house%", "a house"])
    assert "".join(seen).count("house") == 1
