"""Synthetic labelled snippets for training the PII model when no annotations are available.

Each snippet is a few words from the corpus with a synthetic value inserted: either PII or a hard
negative such as a date or a title. The corpus supplies examples of ordinary text, and none of the
generated values describe a real person.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from roadledger.llm.pii_patterns import Span, passes_luhn, find_pattern_spans

# Placeholders: # is a digit, ^ an uppercase letter, % a hex digit and <name> a value from
# ``_PlaceholderSampler``.
PII_TEMPLATES = {
    "email": [
        "<user>@<word>.<domain>",
        "<user>@<word>#.<word>.<domain>",
        "<user> at <word> dot <domain>",
        "<user> [at] <word> [dot] <domain>",
        "<user>(at)<word>(dot)<domain>",
        "<user> @ <word>.<domain>",
    ],
    "ip": [
        "<byte>.<byte>.<byte>.<byte>",
        "2001:db8:%%%%:%%%%:%%%%:%%%%:%%%:%%%%",
        "2001:db8::%%%%:%%%#",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ],
    "card": ["<card>"],
    "phone": [
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ],
    "name": [
        "<given> <family>",
        "<given> <Word>",
        "<given> ^. <family>",
        "<GIVEN> <FAMILY>",
    ],
    "address": ["<house> <Word> <street>", "<house> <Word> <Word> <street>"],
    "account": ["###-##-####", "^^## #### #### #### #### ##", "^^####################"],
    "secret": [
        "AKIA<key>",
        "ghp_<token>",
        "sk-<token>",
        "AKIA" + "^" * 16,
        "ghp_<letters>",
    ],
}
# Templates that count as PII only when preceded by a context cue.
CUED_PII_TEMPLATES = {
    "phone": ["###-####", "### ### ####", "##########"],
    "name": [
        "<Word> <Word>",
        "<Word> <family>",
        "<WORD> <WORD>",
        "<given>",
        "<family>",
        "<Word>",
    ],
    "account": ["#########", "^########"],
    "secret": ["<hex>", "<token>", "<word>##", "<letters>", "<word><word>"],
}
CONTEXT_CUES = {
    "email": ["email: ", "write to ", "contact "],
    "ip": ["IP ", "host ", "from "],
    "card": ["card ", "card number: ", "Visa "],
    "phone": ["call ", "phone: ", "Tel. ", "fax ", "mobile ", "call me at "],
    "name": [
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Dear ",
        "my name is ",
        "Name: ",
        "Herr ",
        "Madame ",
    ],
    "address": ["lives at ", "address: ", "ship to "],
    "account": ["SSN ", "IBAN: ", "passport ", "account "],
    "secret": [
        "password=",
        "password: ",
        'token = "',
        "api_key=",
        "secret: ",
        "Bearer ",
    ],
}
NEGATIVE_TEMPLATES = [
    *(
        "#",
        "##",
        "###",
        "####",
        "#######",
        "#.#",
        "#.#.#",
        "v#.##.#",
        "$#,###.##",
        "##:##:##",
    ),
    *(
        "20##-0#-1#",
        "##/##/19##",
        "19##-20##",
        "pages ###-###",
        "## <word>",
        "<Word> #, 20##",
    ),
    *(
        "order ##########",
        "ISBN 978-#-###-#####-#",
        "commit <hex>",
        "<word>#",
        "<not_card>",
    ),
    *(
        "<byte>.9##.<byte>.<byte>",
        "3##.<byte>.<byte>.<byte>",
        "<byte>.<byte>.<byte>.7##",
    ),
    *(
        "<Word> <Word>",
        "the <Word> <Word> <Word>",
        "<Word> <Word> #.#",
        "@<word>",
        "a dot <word>",
    ),
    *(
        "<echo>",
        "<Word>. <Word> <Word>",
        "<Word> <Word> <Word> <Word> <Word>",
        "+# ###",
    ),
    *(
        "<WORD> <WORD>",
        "<WORD> <WORD> <WORD> <WORD>",
        "the <noun> <word>",
        "<noun> is <word>",
    ),
    *("<compound>", "^<compound>", "<COMPOUND>"),
]
WORD_LISTS = {
    "given": "Ahmed Alice Ana Anna Bob Carlos Daniel David Elena Emily Emma Fatima Hans James Jane "
    "Jean John José Julia Laura Linda Lucas Maria Marie Mary Michael Olga Paul Peter Pierre Priya "
    "Robert Sarah Sofia Susan Thomas Wei William Yuki",
    "family": "Brown Chen Davis Doe Dubois García Ivanov Johnson Jones Khan Kim Lee López Martin "
    "Miller Müller Nguyen Patel Rossi Sato Schmidt Silva Smith Taylor Wang Williams Wilson",
    "street": "Avenue Ave Boulevard Court Drive Lane Place Road Square Street Terrace Way",
    "noun": "key name password secret token",
    "domain": "com de edu es fr io net org",
}


class _PlaceholderSampler:
    """Sample random values for template placeholders. Plain words come from the corpus."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self._rng, self._words = rng, words
        self._makers = {
            "#": lambda: rng.choice(string.digits),
            "^": lambda: rng.choice(string.ascii_uppercase),
            "%": lambda: f"{rng.randrange(16):x}",
            "byte": lambda: str(rng.randrange(256)),
            "house": lambda: str(rng.randrange(1, 10 ** rng.randint(1, 4))),
            "word": lambda: rng.choice(words),
            "Word": lambda: rng.choice(words).capitalize(),
            "compound": lambda: "".join(rng.choices(words, k=12))[
                : rng.randint(20, 24)
            ],
            "echo": lambda: " ".join([self.fill("<Word>")] * rng.randint(2, 5)),
            "user": lambda: self.fill(
                "<word>" + rng.choice(["", ".<word>", ".##", "#"])
            ),
            "hex": lambda: self.fill("%" * rng.randint(16, 40)),
            "key": lambda: self._run(string.ascii_uppercase + string.digits, 16),
            "token": lambda: self._run(
                string.ascii_letters + string.digits, rng.randint(20, 40)
            ),
            "letters": lambda: self._run(string.ascii_letters, rng.randint(20, 40)),
            "card": lambda: self._card(valid=True),
            "not_card": lambda: self._card(valid=False),
        }

    def fill(self, template: str) -> str:
        """Replace each placeholder in ``template`` with an independently sampled value."""
        return re.sub(
            r"<(\w+)>|[#^%]", lambda match: self._draw(match[1] or match[0]), template
        )

    def _draw(self, placeholder: str) -> str:
        if placeholder.isupper():
            return self._draw(placeholder.lower()).upper()
        if placeholder in WORD_LISTS:
            return self._rng.choice(WORD_LISTS[placeholder].split())
        return self._makers[placeholder]()

    def _run(self, alphabet: str, length: int) -> str:
        return "".join(self._rng.choices(alphabet, k=length))

    def _card(self, valid: bool) -> str:
        groups = self._rng.choice(
            [("4###", "####", "####", "####"), ("37##", "######", "#####")]
        )
        template = self._rng.choice(["", "", " ", "-", "."]).join(groups)
        while True:
            number = self.fill(template)
            if passes_luhn(re.sub(r"\D", "", number)) == valid:
                return number


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``count`` synthetic snippets built from ``texts``, each with its PII spans."""
    rng = random.Random(seed)

    def sample_excerpt() -> str:
        text = rng.choice(texts) if texts else ""
        start = rng.randrange(max(len(text) - 60, 1))
        return " ".join(text[start : start + 60].split(" ")[1:-1][: rng.randrange(9)])

    words = re.findall(
        r"\b[a-z]{2,12}\b", " ".join(sample_excerpt() for _ in range(1000))
    )
    words += [
        "".join(rng.choices(string.ascii_lowercase, k=6))
        for _ in range(len(words) + 100)
    ]
    sampler = _PlaceholderSampler(rng, words)
    for _ in range(count):
        kind, cue, value = _sample_insertion(rng, sampler)
        prefix = f"{sample_excerpt()} {cue}".lstrip()
        punctuation = '"' if cue.endswith('"') else rng.choice(["", "", ".", ","])
        snippet = f"{prefix}{value}{punctuation} {sample_excerpt()}".rstrip()
        start, end = len(prefix), len(prefix) + len(value)
        context_spans = [
            span
            for span in find_pattern_spans(snippet)
            if span.end <= start or span.start >= end
        ]
        yield snippet, (
            [Span(kind, start, end), *context_spans] if kind else context_spans
        )


def _sample_insertion(
    rng: random.Random, sampler: _PlaceholderSampler
) -> tuple[str | None, str, str]:
    """Sample a PII kind (``None`` for a negative example), a context cue and the text to insert."""
    if rng.random() < 0.45:
        return (
            None,
            "",
            sampler.fill(rng.choice(NEGATIVE_TEMPLATES)) if rng.random() < 0.8 else "",
        )
    kind = rng.choice(list(PII_TEMPLATES))
    if rng.random() < 0.5:
        return kind, "", sampler.fill(rng.choice(PII_TEMPLATES[kind]))
    template = rng.choice(PII_TEMPLATES[kind] + 2 * CUED_PII_TEMPLATES.get(kind, []))
    return kind, rng.choice(CONTEXT_CUES[kind]), sampler.fill(template)
