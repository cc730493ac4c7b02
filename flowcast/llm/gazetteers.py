"""Gazetteers for PII detection. Entries are lowercase unless matching is case-sensitive."""

# Common given names and family names in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna anne antonio barbara bob camille carlos carmen charles christopher
    claire daniel david elena elizabeth emily emma francisco george hans isabel jacques james jane
    javier jean jennifer jessica john josé joseph juan julia karen klaus laura linda lisa louis luis
    manuel maria marie mary matthew michael michel monika nicolas patricia paul pedro peter petra
    pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
FAMILY_NAMES = frozenset(
    """anderson becker bernard brown clark davis doe dubois dupont durand fernández fischer garcia
    garcía gonzález harris hernández hoffmann jackson johnson jones lee leroy lewis lópez martin
    martínez meyer miller moore moreau müller pérez petit robinson rodríguez sánchez schmidt
    schneider schulz smith taylor thompson wagner walker weber williams wilson""".split()
)
# Honorifics and salutations that precede a name.
TITLES = frozenset(
    "dear dr frau herr madame miss monsieur mr mrs ms prof señor señora".split()
)
# Words that are capitalized in headings and in names of places and organizations.
NON_NAME_WORDS = frozenset(
    """and avenue bank city college commons company county das der die el for foundation general in
    inc institute is lake le les license los ltd new north of on public river road school software
    south states street the this to und united university version with""".split()
)
# Street name suffixes.
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane place rd road square st street way".split()
)
# Access key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Context keywords that indicate each PII type.
CONTEXT_KEYWORDS = {
    "email": frozenset("contact email mail mailto reach write".split()),
    "ip": frozenset("address client host ip ipv6 server".split()),
    "card": frozenset("amex card credit debit mastercard visa".split()),
    "phone": frozenset("call cell fax mobile phone tel telefon telephone".split()),
    "ssn": frozenset("security ssn taxpayer".split()),
    "iban": frozenset("account bank iban konto transfer".split()),
    "birthday": frozenset("birth birthday born dob geboren nacido né née".split()),
    "address": frozenset("address deliver live lives living resides ship".split()),
    "secret": frozenset("apikey bearer key passwd password pwd secret token".split()),
    "name": TITLES
    | frozenset("called name named patient regards signed sincerely".split()),
}
# Context keywords that indicate a number or code is not PII.
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit invoice isbn md5 order release revision sha sha256 sku version".split()
)
