"""Generate synthetic negative examples, which train the network's class for text in none of the labelled languages."""

import random
import string
from collections.abc import Sequence

_CONSONANTS = "bcdfghjklmnpqrstvwxyz"
# Code point ranges for the alphabets from Greek to Khmer, kana, Chinese characters and Hangul syllables.
_ALPHABETS = range(0x370, 0x1800)
_KANA = range(0x3041, 0x3100)
_HAN = range(0x4E00, 0xA000)
_HANGUL = range(0xAC00, 0xD7A4)
# Most modern alphabets fall in this range, which takes two bytes per character in UTF-8.
_SHORT_ALPHABETS = range(0x370, 0x700)


def generate_negative_windows(
    templates: Sequence[bytes], count: int, seed: int
) -> list[bytes]:
    """Generate ``count`` negative windows with lengths based on the labelled ``templates``.

    Each window is either random letters from a random script, or a template with a substitution cipher applied.
    """
    rng, windows = random.Random(seed), []
    for template in rng.choices(templates, k=count):
        alphabet = _sample_alphabet(rng)
        if rng.random() < 0.3:
            text = template.decode(errors="ignore").lower()
            text = text.translate(
                {
                    ord(char): rng.choice(alphabet)
                    for char in sorted(set(text))
                    if char.isalpha()
                }
            )
        else:
            spaces = " " * round(len(alphabet) * rng.choice([0, 0.1, 0.15, 0.25]))
            text = "".join(rng.choices(alphabet + spaces, k=len(template)))
        windows.append(text.encode()[: len(template)])
    return windows


def _sample_alphabet(rng: random.Random) -> str:
    if rng.random() < 0.5:
        letters = rng.choice([_CONSONANTS, string.ascii_lowercase])
        return "".join(
            rng.sample(letters, rng.randint(len(letters) // 2, len(letters)))
        )
    script = rng.choices(
        [_SHORT_ALPHABETS, _ALPHABETS, _KANA, _HAN, _HANGUL], [5, 3, 1, 1, 1]
    )[0]
    if script in (_SHORT_ALPHABETS, _ALPHABETS):
        script = script[rng.randrange(len(script) - 32) :][:32]
    return "".join(map(chr, rng.sample(script, 24)))
