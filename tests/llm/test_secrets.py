import random
import re

from tests.llm.corpus import DOCS, ODD_TEXTS, documents
from tillroll.llm.secrets import find_secrets, guess_bits, scan_secrets

# All values below are made up for these tests.
ACCESS = "AKIA" + "Q7ZK2M4N8P1R"
HEX = "0123456789abcdef" * 2


def plain(text):
    """Pattern matches as their definition reads."""
    low, found = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", []
    found += [("assign", *m.span()) for m in re.finditer(low, text or "", re.I | re.A) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))


TEXTS = [
    *ODD_TEXTS,
    "password: token: abcdefghij and API_KEY='x.y/z=12345'",
    f"🙂 {ACCESS} AKIASHORT {HEX} {HEX[:31]} secret={HEX}",
    'Token" = "short" ſecret=abcdefghij apikey=Abcdefgh',
    "login pwd: tR9$vKq2!xZm8#Lw done",
    "passphrase is password123 today",
    "filler " * 30_000 + "passwd=" + "k" * 5000,
]


def test_patterns_match_their_definition():
    for text in TEXTS:
        assert [s for s in find_secrets(text) if s[0] != "credential"] == plain(text)


def test_credentials_are_judged_by_guess_cost():
    assert [s[0] for s in find_secrets("login pwd: tR9$vKq2!xZm8#Lw done")] == ["credential"]
    assert find_secrets("passphrase is password123 today") == []
    hard, easy = "tR9$vKq2!x", ["password12", "qwertyuiop", "aaaaaaaaaa", "19870412ab", "abcabcabca", "dragonlove"]
    assert all(guess_bits(e) < guess_bits(hard) / 1.5 for e in easy)
    assert guess_bits("") == 0


def test_keywords_inside_identifiers_are_credential_contexts():
    value = "wJa1rXUt/nFEMI+K7MD.NGbPx2RfiCYzEX9mpKEy"
    for name in ("AWS_SECRET_ACCESS_KEY", "DB_PASSWORD_2", "dbPassword", "my-private-key-prod", "githubTokenValue"):
        for text in (f"export {name}=@{value}", f'{{"{name}": "@{value}"}}', f"x={name}=@{value}"):
            at = text.index("@")
            assert ("credential", at, at + 41) in find_secrets(text), text
    assert [s[0] for s in find_secrets("DB_PASSWORD=P@ss9$vKq2!xZm8#Lw")] == ["credential"]
    assert find_secrets("token" * 40_000) == []


def test_credentials_are_marked_to_their_end():
    r = random.Random(3)
    key = "".join(r.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=1600))
    assert find_secrets(f"private_key={key} end") == [("credential", 12, 1612)]
    assert find_secrets("password=Summer2024$xQ9!vK.") == [("assign", 0, 19), ("credential", 9, 27)]
    assert find_secrets("pwd = 'tR9$vKq2,x;Zm8#\"Lw' end") == [("credential", 7, 25)]
    assert find_secrets("pwd: " + "z" * 300 + key[:60]) == [("credential", 5, 365)]
    assert find_secrets("pwd: " + "xy" * 50_000) == []


def test_scan_covers_every_row(spark):
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(documents(spark, TEXTS)).collect()}
    assert got == {i: find_secrets(t) for i, t in enumerate(TEXTS)}
    assert scan_secrets(spark.createDataFrame([], DOCS)).count() == 0


def test_words_of_the_documents_are_cheap(spark):
    prose = [f"Answer {i} was incorrect, but patience helps." for i in range(6)]
    texts = [*prose, "Your password is incorrect", "the secret is patience", "the secret is qxvjwkzpfm"]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in scan_secrets(documents(spark, texts)).collect()}
    assert [got[i] for i in (6, 7, 8)] == [[], [], ["credential"]]


def test_repeated_secrets_are_not_learned_as_words(spark):
    """However many documents leak the same made-up value, it is found in all of them."""
    prose = ["the password is incorrect, try again", "an incorrect answer", "incorrect sums", "not incorrect", "so incorrect!", "incorrect"]
    for n in (1, 5, 50):
        texts = [f"note {i}: the secret is qxvjwkzpfm" for i in range(n)] + ["copied words zzqqxxjjvvkk"] * 9 + prose
        rows = scan_secrets(documents(spark, texts)).collect()
        found = {r.doc_id: [s.kind for s in r.secrets] for r in rows if r.secrets}
        assert found == {i: ["credential"] for i in range(n)}
