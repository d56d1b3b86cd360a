"""Synthetic labelled examples for training the secret tagger when no real labels are available.

All credentials are fake, randomly generated in publicly documented formats. Hard negatives such as
ids, addresses and numbers teach the tagger that not every random-looking string is a secret.
"""

import string
from random import Random
from uuid import UUID

Example = tuple[str, list[tuple[int, int]]]

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits

# Credential prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
)
_SECRET_NAMES = (
    *("password", "passwd", "db_pass", "pwd", "client_secret", "auth_token", "token"),
    *("api_key", "access_key", "private_key", "SECRET_KEY", "credential"),
)
_NON_SECRET_NAMES = (
    "id",
    "user",
    "host",
    "name",
    "version",
    "request_id",
    "file",
    "contact",
    "colour",
)
_ASSIGNMENT_TEMPLATES = (
    *("{}={}", "{}: {}", '{} = "{}"', "{} = '{}'"),
    *('"{}": "{}",', "export {}={}", "--{} {}"),
)


def generate_synthetic_example(context: str, rng: Random) -> Example:
    """Inject secrets and hard negatives into ``context``; return the text and the secret spans."""
    if rng.random() < 0.05:
        context = context.upper()
    parts = [(word, None) for word in context.split(" ")] if rng.random() < 0.7 else []
    for _ in range(rng.randint(1, 4)):
        parts.insert(rng.randint(0, len(parts)), _generate_statement(rng))
    text, spans = "", []
    for part, secret in parts:
        if secret:
            start = len(text) + part.index(secret)
            spans.append((start, start + len(secret)))
        text += part + (" " if len(parts) > 4 else "\n")
    return text, spans


def _generate_statement(rng: Random) -> tuple[str, str | None]:
    """Return a random statement and the secret it contains, if any."""
    template = rng.choice(_ASSIGNMENT_TEMPLATES)
    key = _key(rng)
    negative = _generate_hard_negative(rng)
    secret = rng.choice(
        [
            key,
            _generate_password(rng),
            _random_string(rng, rng.choice([_HEX, _HEX.upper()]), 24, 64),
        ]
    )
    return rng.choice(
        [
            (template.format(rng.choice(_SECRET_NAMES), secret), secret),
            (
                rng.choice(["{}", "{}.", "({})", "Authorization: Bearer {}"]).format(
                    key
                ),
                key,
            ),
            (template.format(rng.choice(_NON_SECRET_NAMES), negative), None),
            (rng.choice([negative, negative, rng.choice(_SECRET_NAMES)]), None),
        ]
    )


def _key(rng: Random) -> str:
    """Generate a credential that is recognisable by its format alone, without a variable name."""
    jwt_parts = [
        prefix + _random_string(rng, _ALPHANUMERIC + "-_", 20, 60)
        for prefix in ("eyJ", "eyJ", "")
    ]
    jwt = ".".join(jwt_parts)
    prefixed_token = rng.choice(_TOKEN_PREFIXES) + _random_string(
        rng, _ALPHANUMERIC, 20, 48
    )
    base64_key = _random_string(rng, _ALPHANUMERIC + "+/", 32, 88) + "=" * rng.randint(
        0, 2
    )
    return rng.choice([jwt, prefixed_token, prefixed_token, base64_key])


def _generate_password(rng: Random) -> str:
    separator = rng.choice(["", "", "!", "#", "$"])
    return separator.join(_random_string(rng, _ALPHANUMERIC, 4, 10) for _ in range(2))


def _generate_hard_negative(rng: Random) -> str:
    a, b, c = (_random_string(rng, string.ascii_lowercase, 3, 9) for _ in range(3))
    numbers = [rng.randrange(256) for _ in range(4)]
    return rng.choice(
        [
            a,
            str(UUID(int=rng.getrandbits(128))),
            _random_string(rng, string.digits, 1, 18),
            "#" + _random_string(rng, _HEX, 6, 8),
            "{}.{}.{}.{}".format(*numbers),
            "+1 ({}) {}-{}{}".format(*numbers),
            f"{a}.{numbers[0]}@{b}{numbers[1] % 10}.example.com",
            f"https://{a}.example.org/{b}/{numbers[0]}/{c.title()}-{a}.html",
            f"{a}{b.title()}{c.title()}{a.title()}",
            f"{a}_{b}_{c}_{numbers[0]}".upper(),
            f"20{numbers[0] % 90 + 10}-10-21T12:{numbers[1] % 50 + 10}:00Z",
        ]
    )


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
