"""Training examples for the secret tagger: random credentials, hard negatives and code inserted into real prose.

Corpora have no secret labels, and real secrets must not be stored for training. All values here are synthetic.
"""

import string
from collections.abc import Iterator, Sequence
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits
HEX = "0123456789abcdef"
# Publicly documented access token prefixes.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "pypi-",
)
# Context templates for keys, passwords and non-secret values; {} is the value placeholder.
KEY_TEMPLATES = (
    "{}",
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "X-Auth-Key: {}",
    "export ACCESS_KEY={}",
    '"private_key": "{}",',
    "credentials = '{}'",
    'token = "{}"',
    "the key is {}.",
    "login({})",
)
PASSWORD_TEMPLATES = (
    "password is {}",
    "passphrase: {}",
    "--password {}",
    "pwd={};",
    "DB_PASS={}",
    '"pass": "{}"',
    "password = '{}'",
    "postgres://admin:{}@db.example.com/main",
)
NEGATIVE_TEMPLATES = (
    "{}",
    "`{}`,",
    "{},",
    "{}.",
    "({})",
    "{}!!",
    "{}###",
    "id: {}",
    "name={}",
    'a = "{}"',
    '"a": "{}",',
)
# Prose that mentions secrets but contains none.
NEGATIVE_PROSE = (
    "The password is required, and the key is under the mat. Change your passphrase or token often: "
    "a secret shared with the bearer of this letter is no secret. Basic credentials pass the login."
)
EXCERPT_WORDS = 12
# Source code templates without secrets; each {} is an identifier or a number.
CODE_TEMPLATES = (
    "{} = {}({}, {})",
    "{} = {}.{}({}={})",
    "{}, {} = {}[{}], {}",
    "def {}(self, {}: {}) -> {}:",
    "if {} is None or {} is not {}:",
    "for key, {} in {}.items(): pass",
    "return {}.{}({})",
    "from {}.{} import {}",
    '>>> {}.select("{}", "{}").show()',
    "{{'{}': '{}', 'key': {}}}",
    'key={}, value="{}", type="{}"',
    "const {} = new {}({});",
    "SELECT {} AS {} FROM {};",
    "| {} | {}|{}|",
    ":class:`{}` is {}, the key is a {}.",
    "--{} {} {}={}",
)
CODE_WORDS = """
add array base class col column config count create data date default distance double error field file float frame
function get handler id index input int item key length list map max model name node number object output param
path read result row schema set size state stream string struct sum table test time token type utf value vector
""".split()


def _random_text(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_key(rng: Random) -> str:
    match rng.randrange(6):
        case 0 | 1:
            return rng.choice(TOKEN_PREFIXES) + _random_text(rng, ALPHANUMERIC, 20, 48)
        case 2:
            return _random_text(rng, ALPHANUMERIC + "+/", 24, 64) + "=" * rng.randrange(
                3
            )
        case 3:
            return "eyJ" + ".".join(
                _random_text(rng, ALPHANUMERIC + "-_", 16, 44) for _ in range(3)
            )
        case _:
            alphabets = (ALPHANUMERIC, HEX, string.ascii_uppercase + string.digits)
            return _random_text(rng, rng.choice(alphabets), 24, 48)


def _random_password(rng: Random) -> str:
    stem = _random_text(rng, rng.choice((ALPHANUMERIC, string.ascii_lowercase)), 4, 10)
    return (
        stem
        + rng.choice(("", "", "", "!", "#", "$", "_", "&"))
        + _random_text(rng, string.digits, 1, 4)
    )


def _random_hard_negative(rng: Random, words: Sequence[str]) -> str:
    def digits(min_length: int, max_length: int) -> str:
        return _random_text(rng, string.digits, min_length, max_length)

    parts = [
        word if word.isalpha() else "value"
        for word in rng.choices(words, k=rng.randint(2, 5))
    ]
    factories = (
        lambda: digits(1, 20),
        lambda: ".".join(digits(1, 3) for _ in parts),
        lambda: f"+{digits(1, 2)} ({digits(3, 3)}) {digits(3, 3)}-{digits(4, 4)}",
        lambda: f"{digits(4, 4)}-{digits(2, 2)}-{digits(2, 2)}T{digits(2, 2)}:{digits(2, 2)}Z",
        lambda: "-".join(
            _random_text(rng, HEX, size, size) for size in (8, 4, 4, 4, 12)
        ),
        lambda: f"{parts[0]}.{digits(1, 3)}@{parts[1]}{digits(0, 1)}.example.com",
        lambda: f"https://example.org/{'/'.join(parts)}?page={digits(1, 5)}",
        lambda: parts[0] + "".join(map(str.title, parts[1:])) + digits(0, 1),
        lambda: rng.choice(("", "_", "-", "/")).join(parts),
        lambda: parts[0] + rng.choice(("", "_", "-")) + digits(1, 4),
    )
    value = rng.choice(factories)()
    return value.upper() if rng.random() < 0.15 else value


def _random_identifier(rng: Random, words: Sequence[str]) -> str:
    pool = [
        *filter(str.isalpha, rng.choices(words, k=3)),
        *rng.choices(CODE_WORDS, k=4),
    ]
    parts = [
        part.lower()
        for part in rng.choices(pool, k=rng.choice((1, 1, 1, 2, 2, 3, 4, 6)))
    ]
    camel = "".join(map(str.title, parts))
    name = rng.choice(
        (
            "_".join(parts),
            "_".join(parts).upper(),
            camel,
            camel[0].lower() + camel[1:],
            camel,
            "0x",
        )
    )
    return name + rng.choice(("", "", "", "1", "2", "3", "8", "32", "64", "256"))


def _random_code(rng: Random, words: Sequence[str]) -> str:
    lines = rng.choices(CODE_TEMPLATES, k=rng.randint(1, 3))
    return "".join(
        line.format(*(_random_identifier(rng, words) for _ in range(line.count("{}"))))
        + "\n"
        for line in lines
    )


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int = 0
) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Yield ``count`` examples built from excerpts of ``texts``, with the code point spans of the inserted secrets."""
    rng = Random(seed)
    fallback_words, sources = NEGATIVE_PROSE.split(), [
        words for text in texts if (words := text.split())
    ]
    for _ in range(count):
        words = (
            rng.choice(sources) if sources and rng.random() < 0.9 else fallback_words
        )
        n_words = rng.choice((0, EXCERPT_WORDS // 4, EXCERPT_WORDS, EXCERPT_WORDS))
        text, spans, has_code = "", [], rng.random() < 0.4
        for _ in range(2):
            excerpt_start = rng.randrange(len(words))
            text += "".join(
                f"{word} " for word in words[excerpt_start : excerpt_start + n_words]
            )
            text += _random_code(rng, words) if has_code else ""
            kind_draw = rng.random()
            if kind_draw < 0.25:
                template = rng.choice(KEY_TEMPLATES)
                value = _random_key(rng)
            elif kind_draw < 0.45:
                template = rng.choice(PASSWORD_TEMPLATES)
                value = _random_password(rng)
            else:
                text += (
                    rng.choice(NEGATIVE_TEMPLATES).format(
                        _random_hard_negative(rng, words)
                    )
                    + "\n"
                )
                continue
            start = len(text) + template.index("{}")
            spans.append((start, start + len(value)))
            text += template.format(value) + "\n"
        yield text, spans
