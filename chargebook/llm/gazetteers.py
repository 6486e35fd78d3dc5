"""Gazetteers used by `span_labelers` to detect PII. All entries are lowercase."""

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset("""
    alejandro alice andreas andrew anna anthony antonio barbara camille carlos carmen catherine
    charles christopher claire daniel david elena elizabeth emily emma francisco françois hans helga
    isabel isabelle jacques james jane javier jean jennifer jessica john joseph josé juan julia
    jürgen karen klaus laura linda lisa lucía luis lukas manuel margaret maria marie mary maría
    matthew michael michel monika nancy nathalie nicolas olivia pablo patricia paul peter petra
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    """.split())
SURNAMES = frozenset("""
    anderson becker bernard brown davis dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martinez martínez
    meyer miller moore moreau müller pérez rodriguez rodríguez schmidt schneider schulz smith
    sánchez taylor thompson wagner weber williams wilson
    """.split())

# Words that mark a capitalized phrase as a place or organization name.
NON_PERSON_WORDS = frozenset("""
    airport avenue bank church city college commons company corporation county foundation hospital
    hotel inc institute island lake license ltd mount museum park river road saint san santa school
    street university
    """.split())

STREET_WORDS = frozenset(
    "ave avenida avenue blvd boulevard calle court drive lane place plaza road rue street".split()
)

# Role-based (non-personal) mailboxes and common top-level domains for email addresses.
ROLE_MAILBOXES = frozenset(
    "abuse admin info noreply postmaster sales support webmaster".split()
)
TOP_LEVEL_DOMAINS = frozenset(
    "at ca ch com de edu es eu fr gov io it mx net nl org uk us".split()
)

# Prefixes of card numbers, bank accounts, phone numbers and access keys.
CARD_ISSUERS = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
BANK_COUNTRIES = (
    "at",
    "be",
    "ch",
    "de",
    "es",
    "fr",
    "gb",
    "ie",
    "it",
    "nl",
    "pl",
    "pt",
    "se",
)
CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+41",
    "+43",
    "+44",
    "+49",
    "+52",
    "+61",
    "+81",
    "+91",
)
TOLL_FREE_CODES = ("800", "833", "844", "855", "866", "877", "888")
KEY_PREFIXES = ("akia", "ghp_", "sk_live_", "xoxb-")

# Prefixes of private and reserved IP addresses, which do not identify a person.
LOCAL_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "255.")

# Placeholder values used for secrets in documentation.
PLACEHOLDERS = frozenset(
    "changeme example password placeholder redacted required secret".split()
)

# Context keywords for each PII type, and keywords that indicate a non-PII number.
_CONTACT_CUES = (
    "call cell contact correo email fax mail mobile phone tel telefon teléfono write"
)
_PAYMENT_CUES = (
    "account amex card carte compte cuenta iban karte konto mastercard tarjeta visa"
)
CUES = {
    pii_type: frozenset(words.split())
    for pii_type, words in {
        "email": _CONTACT_CUES,
        "ip": "address client host ip login visitor",
        "card": _PAYMENT_CUES,
        "phone": _CONTACT_CUES,
        "account": _PAYMENT_CUES,
        "address": "address adresse dirección deliver home lives resides ship wohnt",
        "contact": _CONTACT_CUES,
        "name": "dear dr frau herr madame monsieur mr mrs ms name named prof señor señora signed",
        "secret": "apikey bearer key passwd password pwd secret token",
        "ssn": "security social ssn taxpayer",
    }.items()
}
NON_PII_CUES = frozenset(
    "build checksum invoice isbn order release serial sku version".split()
)
