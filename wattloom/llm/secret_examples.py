"""Synthetic labelled findings based on common credential formats and on harmless strings that resemble them.

Real leaks are too rare, and too dangerous, to keep as training data. Every value here is randomly generated.
"""

from __future__ import annotations

from base64 import b64encode, urlsafe_b64encode
from collections.abc import Iterator
from itertools import islice
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from uuid import UUID

from wattloom.llm.secret_rules import Sighting, candidates, sightings

# Token prefixes of widely used services.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "ASIA",
    "hf_",
    "npm_",
    "SG.",
)
# Names of settings that hold a key, a password, or a non-secret value.
KEY_NAMES = (
    "key",
    "auth",
    "credential",
    "private_key",
    "access_key",
    "SECRET_KEY",
    "signature",
    "session",
    "token",
)
PASSWORD_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "DB_PASSWORD",
    "Password",
)
NON_SECRET_NAMES = (
    "name",
    "color",
    "version",
    "path",
    "host",
    "id",
    "date",
    "user",
    "mode",
    "Note",
    "See",
    "TITLE",
    "type",
)
ASSIGNMENT_TEMPLATES = (
    '{} = "{}"',
    "{}={}",
    "{}: {}",
    '"{}": "{}"',
    "{} = '{}'",
    "{} = {}",
)
DELIMITER_PAIRS = (
    "  ",
    "  ",
    "  ",
    "\n\n",
    " ,",
    "()",
    " (",
    '""',
    "''",
    "``",
    "[]",
    ("\n" + " " * 8, "\n" + " " * 8),
)
PLACEHOLDERS = (
    "<hidden>",
    "[REDACTED]",
    "********",
    "${PASSWORD}",
    "required",
    "xxxxxxxx",
    "os.environ",
)
# How identifiers appear in source code and markup.
CODE_TEMPLATES = (
    *(
        "{}",
        "{}",
        "{}",
        "_{}",
        "{}.",
        "{}(",
        "{})",
        "{}()",
        "{}({})",
        "{}[{}]",
        "[{}]",
        "({}",
        "{{{}}}",
        "{}]]",
    ),
    *(
        "`{}`",
        "`{}`.",
        "**{}**",
        "{}.{}",
        "{}.{}()",
        "{}.{}({}",
        "{}._{}",
        "{}_{}",
        "{}/{}",
        "{}.{}.{}",
        "{}-{}",
    ),
    *("{}={}", '{}="{}"', "{}=10", "{}({}={}"),
)
DOMAIN_AND_FILE_SUFFIXES = (
    "com",
    "org",
    "net",
    "example.com",
    "io",
    "txt",
    "py",
    "html",
    "tar.gz",
)
WORD_SUFFIXES = ("", "", "", "", ",", ".", "!", "é", "*", "#", " |", ":", " =")
CONSONANTS = "bccddfghhjkllmmnnnppqrrrsssttttvwxyz"
VOWELS = "aaeeeiioou"


def generate_findings(count: int, seed: int = 0) -> list[tuple[Sighting, bool]]:
    """Generate `count` (sighting, is_secret) pairs. Secrets and hard negatives are sampled with equal probability."""
    return list(islice(_ExampleGenerator(seed).findings(), count))


class _ExampleGenerator(Random):
    def findings(self) -> Iterator[tuple[Sighting, bool]]:
        while True:
            is_secret = self.random() < 0.5
            snippet, value = self.secret() if is_secret else self.look_alike()
            opening, closing = self.choice(DELIMITER_PAIRS)
            text = f"{self.prose()}{opening}{snippet}{closing}{self.prose()}".strip()
            value_start = text.rindex(value)
            for start, end in candidates(text):
                if start < value_start + len(value) and value_start < end:
                    yield next(sightings(text, start, end)), is_secret

    def secret(self) -> tuple[str, str]:
        if self.random() < 0.2:
            weak_password = (
                self.word().capitalize()
                + self.draw(digits, 1, 4)
                + self.draw("!#$@", 0, 1)
            )
            value = self.choice(
                [weak_password, self.draw(ascii_letters + digits + "!#$%&*@", 8, 16)]
            )
            return self.assigned(self.choice(PASSWORD_NAMES), value)
        value = self.choice(
            [
                self.choice(TOKEN_PREFIXES) + self.draw(ascii_letters + digits, 20, 48),
                self.draw(ascii_letters + digits, 20, 64),
                self.draw(
                    self.choice([ascii_uppercase, ascii_lowercase, "ABCDEF", "abcdef"])
                    + digits,
                    24,
                    64,
                ),
                b64encode(self.randbytes(self.randint(16, 64))).decode(),
                "eyJ"
                + ".".join(
                    urlsafe_b64encode(self.randbytes(3 * self.randint(5, 14))).decode()
                    for _ in range(3)
                ),
            ]
        )
        return self.choice(
            [
                self.assigned(self.choice(KEY_NAMES), value),
                (f"Bearer {value}", value),
                (value, value),
            ]
        )

    def look_alike(self) -> tuple[str, str]:
        if self.random() < 0.05:
            return self.assigned(
                self.choice(PASSWORD_NAMES + KEY_NAMES), self.choice(PLACEHOLDERS)
            )
        if self.random() < 0.5:
            value = self.choice(CODE_TEMPLATES).format(
                self.name(), self.name(), self.name()
            )
            return self.choice(
                [
                    self.assigned(
                        self.choice([self.name(), self.word(), "key"]), value
                    ),
                    (value, value),
                ]
            )
        words = [
            self.word() + self.draw(digits, 0, self.choice([0, 2]))
            for _ in range(self.randint(2, 5))
        ]
        value = self.choice(
            [
                self.choice("._-/").join(words),
                self.choice("._-/").join(words).upper(),
                self.choice(CODE_TEMPLATES).format(
                    round(self.expovariate(0.1), self.randint(1, 12)), "0", "1"
                ),
                f"{words[0]}.{self.draw(digits, 1, 3)}@{words[1]}.{self.choice(DOMAIN_AND_FILE_SUFFIXES)}",
                f"https://{words[0]}.{self.choice(DOMAIN_AND_FILE_SUFFIXES)}/{'/'.join(words[1:])}",
                self.choice(".-/").join(
                    self.draw(digits, 1, 4) for _ in range(self.randint(3, 5))
                ),
                f"{self.randint(1990, 2040)}-{self.draw(digits, 2, 2)}-{self.draw(digits, 2, 2)}T12:30:00Z",
                str(UUID(int=self.getrandbits(128), version=4)),
            ]
        )
        return self.choice(
            [
                self.assigned(self.choice([*NON_SECRET_NAMES, self.word()]), value),
                (value, value),
            ]
        )

    def assigned(self, name: str, value: str) -> tuple[str, str]:
        return self.choice(ASSIGNMENT_TEMPLATES).format(name, value), value

    def draw(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        syllables = "".join(
            self.choice(VOWELS) + self.draw(CONSONANTS, 1, 2)
            for _ in range(self.randint(1, 4))
        )
        return self.draw(CONSONANTS, 0, 2) + syllables + self.draw(VOWELS, 0, 1)

    def name(self) -> str:
        parts = [
            self.word()[: self.randint(2, 9)].capitalize()
            for _ in range(self.randint(1, 4))
        ]
        extra = self.choice(
            ["", "", "", self.draw(ascii_uppercase, 1, 4), self.draw(digits, 1, 2)]
        )
        parts.insert(
            self.randint(extra.isdigit(), len(parts) - extra.isdigit() or 1), extra
        )
        return self.choice([parts[0], parts[0].lower()]) + "".join(parts[1:])

    def prose(self) -> str:
        suffixes = self.choices(WORD_SUFFIXES, k=self.choice([0, 1, 5, 5, 5]))
        words = " ".join(
            self.choice([self.word] * 3 + [self.name])() + suffix for suffix in suffixes
        )
        return self.choice([words, words, words.capitalize(), words.upper()])
