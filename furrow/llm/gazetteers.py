"""Lower-case word lists (gazetteers) for the PII labelers."""

# Common given names in English, French, German and Spanish, excluding those that are also ordinary words.
GIVEN_NAMES = """
    ahmed alejandro alexander alice amanda ana andrea andreas andrew anna anne anthony antoine antonio barbara brian
    camille carlos carmen catherine charles christopher claire daniel david diego elena elizabeth emily emma eric
    fatima francisco françois george hannah hans helen isabel isabelle jacques james jane javier jean jennifer jessica
    john jorge josé joseph juan julia jürgen karen kevin klaus laura linda lisa lucía luis lukas manuel margaret maria
    maría marie mary matthew michael michel michelle miguel mohammed monika nathalie nicolas olivia pablo patricia paul
    pedro peter philippe pierre priya richard robert sabine sandra sarah sofía sophie stefan steven susan thomas ursula
    william wolfgang
""".split()

# Common family names in the same languages.
FAMILY_NAMES = """
    adams allen anderson baker becker bernard brown campbell carter chen clark davis díaz dubois dupont durand evans
    fernández fischer garcia garcía gómez gonzalez gonzález harris hernández hoffmann jackson johnson jones khan kim
    koch laurent lee lefebvre leroy lewis lopez lópez martin martinez martínez meyer miller mitchell moore moreau müller
    nelson nguyen patel pérez richter roberts robinson rodriguez rodríguez sánchez schmidt schneider schulz scott singh
    smith taylor thompson torres wagner walker wang weber williams wilson wright zhang
""".split()

# Personal email providers.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud outlook proton protonmail yahoo".split()

# Street address suffixes.
STREET_TYPES = "ave avenue blvd boulevard court drive lane place rd road square street terrace way".split()

# Words indicating that a capitalised phrase names an organisation, place or creative work rather than a person.
PUBLIC_TERMS = """
    academy agency airport association avenue award bank bridge cathedral center centre church city college commons
    company corporation council county department foundation group hall hospital hotel inc institute island lake library
    licence license ltd ministry mount museum national park press prize public republic river road saint san santa
    school society square state states station street theatre university
""".split()

# Context words that mark the following number or code as a non-personal identifier.
NON_PII_CUES = """
    build checksum commit digest doi ean hash invoice isbn md5 model order part release revision section serial sha sha1
    sha256 sku ticket tracking uuid version
""".split()

# Units that mark the preceding number as a quantity.
UNITS = "bytes dollars eur euros gb kg km mb metres miles ms seconds tonnes usd".split()
