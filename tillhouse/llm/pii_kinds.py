"""Definitions of the PII kinds that need a classifier, and synthetic training examples for them."""

import random
import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple


class CandidateGenerator(NamedTuple):
    """Patterns, context keywords and example templates for one PII kind.

    ``pattern`` matches candidates, ``usual`` matches their most common format, and ``cues`` are preceding keywords.

    In the templates, ``#`` is a digit, ``%`` a hexadecimal digit, ``&`` a name and ``!`` a check digit. Values from
    ``telling`` templates are PII unless the context indicates otherwise; ``vague`` ones need supporting context.
    """

    pattern: str
    usual: str
    cues: Sequence[str]
    telling: Sequence[str]
    vague: Sequence[str]


_NEVER_MATCH_PATTERN = r"(?!)"
_AT_PATTERN = r"(?:\x20?[\[({]at[\])}]\x20?|\x20@\x20)"
_DOT_PATTERN = r"(?:\x20?[\[({]dot[\])}]\x20?|\x20dot\x20|\.)"

GENERATORS = {
    "local_phone": CandidateGenerator(
        r"(?<![0-9])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?: [0-9]{2}){4}",
        (
            "phone",
            "tel",
            "call",
            "call me on",
            "mobile",
            "cell",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        ("(###) ###-####", "###-###-####", "###.###.####", "0# ## ## ## ##"),
        ("##########", "### ### ###", "0###/#######", "0## #### ####", "###-####"),
    ),
    "card_number": CandidateGenerator(
        r"(?<![0-9])[0-9]{4}[ .-]?(?:[0-9]{4}[ .-]?[0-9]{4}[ .-]?[0-9]{4}|[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        r"[3-6].*",
        (
            "card",
            "card number",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        (
            "4##############!",
            "5### #### #### ###!",
            "4###.####.####.###!",
            "37## ###### ####!",
        ),
        ("################", "####-####-####-####"),
    ),
    "id_number": CandidateGenerator(
        r"(?<![A-Za-z0-9])[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,11}[A-Z]?(?![A-Za-z0-9])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        (
            "ssn",
            "social security",
            "passport",
            "tax id",
            "patient",
            "ausweis",
            "passeport",
            "pasaporte",
            "dni",
        ),
        ("###-##-####",),
        ("#########", "### ## ####", "X########", "########Z", "AB######C"),
    ),
    "iban": CandidateGenerator(
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
        _NEVER_MATCH_PATTERN,
        ("iban", "bank account", "konto", "compte", "cuenta"),
        (
            "DE!!##################",
            "GB!! BANK #### #### #### ##",
            "ES!! #### #### #### #### ####",
        ),
        ("PO##############", "FR## #### #### #### ####"),
    ),
    "birth_date": CandidateGenerator(
        r"(?<![0-9])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}(?![0-9])",
        _NEVER_MATCH_PATTERN,
        (
            "born",
            "born on",
            "dob",
            "date of birth",
            "birthday",
            "geboren",
            "naissance",
            "nacimiento",
        ),
        (),
        ("19##-0#-1#", "0#/2#/19##", "1#.0#.200#"),
    ),
    "device_address": CandidateGenerator(
        r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z])",
        r"(?:\w{2}:){5}\w{2}|(?:\w+:){7}\w+|[2f]\w{3}(?::\w+)*::.*",
        ("ip", "ipv6", "mac", "device"),
        (
            "2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%",
            "2001:db8::%%%%:%%",
            "fe80::%%%:%%%%",
            "%%:%%:%%:%%:%%:%%",
        ),
        ("%%%%:%%%%:%%%%",),
    ),
    "spelled_email": CandidateGenerator(
        rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}+{_AT_PATTERN}[a-z0-9-]{{1,63}}+(?:{_DOT_PATTERN}[a-z0-9-]{{1,63}}+){{1,4}}",
        r"(?i).*[a-z]{2}",
        ("email", "mail", "contact", "write to", "courriel", "correo"),
        ("& [at] example [dot] com", "&.&(at)example.org", "&## @ example.net"),
        (),
    ),
    "street_address": CandidateGenerator(
        r"(?<![A-Za-z0-9])[0-9]{1,5}(?: \p{Lu}\p{Ll}{1,20}){1,3} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Way)\b",
        r".* (?:Street|St|Avenue|Ave|Road|Rd|Lane)",
        ("address", "lives at", "ship to", "home"),
        ("### Maple Street", "## North Mill Rd", "#### Harbour Avenue"),
        ("## Orchard Way", "### Hill Drive"),
    ),
}

# Keywords indicating that the number that follows is not PII.
NON_PII_CUES = (
    "order",
    "invoice",
    "serial",
    "version",
    "isbn",
    "tracking",
    "ticket",
    "sku",
    "ref",
    "total",
    "part",
)

_NON_PII_TEMPLATES = (
    "# ### ###",
    "19##-20##",
    "1#:2#:3#",
    "##.######",
    "978-#-###-#####-#",
    "%" * 40,
    "## @ #.##",
)
_CUE_SUFFIXES = (" ", ": ", " is ", " no. ", " number ", " #", "=")


def generate_synthetic_examples(
    contexts: Sequence[str], count: int, seed: int = 0
) -> Iterator[dict]:
    """Yield rows of ``doc_id``, ``text`` and ``spans``: a synthetic PII or non-PII value between two ``contexts``."""
    rng = random.Random(seed)
    for doc_id in range(count):
        kind, generator = rng.choice(list(GENERATORS.items()))
        cases = [
            ([*generator.telling, *generator.vague], generator.cues, True),
            (generator.telling, (), True),
            (generator.vague, (), False),
            (
                [
                    *generator.vague,
                    *(
                        template
                        for template in generator.telling
                        if "&" not in template
                    ),
                ],
                NON_PII_CUES,
                False,
            ),
            (_NON_PII_TEMPLATES, (), False),
        ]
        templates, cues, is_pii = rng.choice([case for case in cases if case[0]])
        cue = rng.choice(cues) + rng.choice(_CUE_SUFFIXES) if cues else ""
        prefix = f"{rng.choice(contexts)} {cue}"
        value = _fill_template(rng.choice(templates), rng)
        text = (
            prefix + value + rng.choice((" ", ". ", ", ", "\n")) + rng.choice(contexts)
        )
        span = {"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}
        yield {"doc_id": doc_id, "text": text, "spans": [span] if is_pii else []}


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        alphabet = {
            "#": string.digits,
            "%": string.hexdigits[:16],
            "&": string.ascii_lowercase,
        }[match[0]]
        return "".join(
            rng.choices(alphabet, k=rng.randint(3, 8) if match[0] == "&" else 1)
        )

    value = re.sub("[#%&]", fill_placeholder, template)
    if "!!" in value:
        rotated = (value[4:] + value[:2]).replace(" ", "") + "00"
        return value.replace(
            "!!", f"{98 - int(''.join(str(int(char, 36)) for char in rotated)) % 97:02}"
        )
    digits = map(int, reversed(re.findall("[0-9]", value)))
    luhn_sum = sum(
        digit if i % 2 else sum(divmod(2 * digit, 10)) for i, digit in enumerate(digits)
    )
    return value.replace("!", str(-luhn_sum % 10))
