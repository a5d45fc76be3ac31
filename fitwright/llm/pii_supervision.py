"""Distant supervision for training the PII model on an unannotated corpus.

Passages sampled from the corpus provide realistic background text. Synthetic names and numbers are inserted into
them, along with non-PII hard negatives, and the positions of the inserted entities become the labels.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import count
from random import Random

from fitwright.llm.pii_patterns import Span, is_card
from fitwright.llm.pii_tokens import CUES

PASSAGE_WORDS = 50

NAME_TEMPLATES = (
    "{First} {Last}",
    "{First} {Last}",
    "{Last}",
    "{First} {Initial}. {Last}",
    "{First} {Other}-{Last}",
)
REPEAT_MENTION_TEMPLATES = (
    "<name {Last}>",
    "<name {First} {Last}>",
    "{word}. <name {Last}>",
    "<name {Last}>'s",
    "<name {LAST}>",
)
PHONE_TEMPLATES = (
    "({area}) {exchange}-{line}",
    "{area}-{exchange}-{line}",
    "{exchange}-{line}",
    "0{area} {exchange}{line}",
)
ACCOUNT_TEMPLATES = (
    "{area}-{pair}-{line}",
    "{area}{exchange}{line}",
    "{line}",
    "{year} {line} {pair}",
)
NON_PII_WORD_TEMPLATES = (
    "{Word}",
    "{Word} {Other}",
    "{word}. {Word}",
    "{WORD}",
    "{word}.\n{Word}",
    "{Word}, {Other}",
)
NON_PII_NUMBER_TEMPLATES = (
    "{year}",
    "{pair}",
    "{area}.{pair}",
    "{year}-{pair}-{pair}",
    "{area} {exchange}",
    "{area}{line}",
    "{serial}",
)
INTERNATIONAL_PHONE_TEMPLATES = (
    "1 ({area}) {exchange}-{line}",
    "44 {area} {exchange} {line}",
)
MAILBOX_TEMPLATES = ("{word}", "{word}.{pair}", "{mailbox}", "{mailbox}.{pair}")
HARD_NEGATIVE_TEMPLATES = (
    "{field} {Word}",
    "{phone} {Word}",
    "{account} {Word}",
    "{phone} {pair}",
    "{account} {area}",
)

# Each scenario is (initial templates, follow-up templates). An example uses one initial template and zero or more
# follow-ups. Entities are marked up as <kind text>.
SCENARIOS = (
    (
        [
            f"{{title}}{sep}<name {name}>"
            for sep in (" ", ". ")
            for name in (*NAME_TEMPLATES, "{LAST}")
        ],
        REPEAT_MENTION_TEMPLATES,
    ),
    (
        [
            f"{{greeting}} <name {name}>{end}"
            for name in NAME_TEMPLATES
            for end in (",", ",\n", "")
        ],
        REPEAT_MENTION_TEMPLATES,
    ),
    (
        [
            f"{{naming}} <name {name}>{end}"
            for name in NAME_TEMPLATES
            for end in (",", ".", "")
        ],
        REPEAT_MENTION_TEMPLATES,
    ),
    (
        [
            f"{cue}<name {name}>{end}"
            for cue in ("{closing},\n", "{field}: ")
            for name in NAME_TEMPLATES
            for end in "\n,"
        ],
        REPEAT_MENTION_TEMPLATES,
    ),
    (
        [
            f"<name {{First}} {{Last}}> {{word}} {{first}}{sep}{{last}}@example.org"
            for sep in "._"
        ],
        REPEAT_MENTION_TEMPLATES,
    ),
    (
        [
            f"{{phone}}{sep}<number {number}>"
            for sep in (" ", ": ", ". ")
            for number in PHONE_TEMPLATES
        ],
        ["<number {exchange}-{line}>"],
    ),
    (
        [
            f"{{account}}{sep}<number {number}>"
            for sep in (" ", ": ", " #")
            for number in ACCOUNT_TEMPLATES
        ],
        ["<number {line}>"],
    ),
    (
        [f"+{number}" for number in INTERNATIONAL_PHONE_TEMPLATES],
        [f"<number {number}>" for number in PHONE_TEMPLATES],
    ),
    # The regex patterns miss card numbers that are adjacent to another number.
    (
        [
            "{card}",
            *(
                f"<number {{card}} {number}>"
                for number in (*PHONE_TEMPLATES, "{pair}.{area}.{pair}.{exchange}")
            ),
        ],
        ["<number {card_end}>"],
    ),
    (
        [
            "{card}",
            *(
                f"<number {number} {{card}}>"
                for number in INTERNATIONAL_PHONE_TEMPLATES + PHONE_TEMPLATES
            ),
        ],
        ["<number {card_end}>"],
    ),
    (
        [f"{mailbox}@example.org" for mailbox in MAILBOX_TEMPLATES],
        NON_PII_WORD_TEMPLATES,
    ),
    (
        [
            f"{{{cue}}}{sep}{{Word}}"
            for cue in ("greeting", "closing", "field", "phone")
            for sep in (". ", "-")
        ],
        NON_PII_WORD_TEMPLATES,
    ),
    (HARD_NEGATIVE_TEMPLATES, NON_PII_NUMBER_TEMPLATES),
    (NON_PII_WORD_TEMPLATES, NON_PII_WORD_TEMPLATES),
    (NON_PII_NUMBER_TEMPLATES + PHONE_TEMPLATES, NON_PII_NUMBER_TEMPLATES),
)
FOLLOW_UP_COUNTS = (0, 0, 1, 1, 2, 3, 8)
ENTITY = re.compile(r"<(name|number) ([^>]*)>")


def generate_synthetic_examples(
    texts: Sequence[str], num_examples: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield random passages from ``texts``, each with one scenario inserted, along with their entity spans.

    If ``texts`` has too few words for a passage, it is padded with random words.
    """
    rng = Random(seed)
    words = [word for text in texts for word in text.split(" ") if word]
    words += [_random_letters(rng) for _ in range(PASSAGE_WORDS - len(words))]
    for _ in range(num_examples):
        start = rng.randrange(len(words) - PASSAGE_WORDS + 1)
        passage = [
            word.replace("<", "") for word in words[start : start + PASSAGE_WORDS]
        ]
        (initial_templates, follow_up_templates), slot_values = rng.choice(
            SCENARIOS
        ), _random_slot_values(rng)
        sampled_follow_ups = rng.choices(follow_up_templates, k=2)
        for template in [
            rng.choice(initial_templates),
            *rng.choices(sampled_follow_ups, k=rng.choice(FOLLOW_UP_COUNTS)),
        ]:
            position = rng.randrange(PASSAGE_WORDS)
            passage[position] = (
                f"{template.format(**slot_values)} {_random_letters(rng)} {passage[position]}"
            )
        yield _parse_entity_markup(" ".join(passage))


def _random_slot_values(rng: Random) -> dict[str, str]:
    values = {
        cue: rng.choice([str.lower, str.capitalize])(rng.choice(CUES[cue]))
        for cue in CUES
    }
    for slot in ("first", "last", "other", "word"):
        word = _random_letters(rng)
        values |= {
            slot: word,
            slot.capitalize(): word.capitalize(),
            slot.upper(): word.upper(),
        }
    values |= {
        "mailbox": values["word"],
        "word": _random_letters(rng),
        "Initial": rng.choice(string.ascii_uppercase),
    }
    lengths = {
        "pair": 2,
        "area": 3,
        "exchange": 3,
        "line": 4,
        "year": 4,
        "serial": rng.randint(5, 24),
    }
    values |= {slot: _random_digits(rng, length) for slot, length in lengths.items()}
    card = next(filter(is_card, (_random_digits(rng, 16) for _ in count())))
    return values | {"card": card, "card_end": card[-4:]}


def _parse_entity_markup(markup: str) -> tuple[str, list[Span]]:
    text, *parts = ENTITY.split(markup)
    spans = []
    for kind, entity, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append(Span(kind, len(text), len(text) + len(entity)))
        text += entity + trailing_text
    return text, spans


def _random_letters(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))


def _random_digits(rng: Random, length: int) -> str:
    return "".join(rng.choices(string.digits, k=length))
