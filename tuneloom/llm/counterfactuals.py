"""Counterfactual text generation by swapping identity terms."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Sequence


def _group_by_inflection(*specs: str) -> tuple[tuple[str, ...], ...]:
    """Expand "stem:suffix,suffix,..." specs into one term group per grammatical form."""
    parts = (spec.split(":") for spec in specs)
    forms = (
        [stem + suffix for suffix in suffixes.split(",")] for stem, suffixes in parts
    )
    return tuple(zip(*forms, strict=True))


def _inflect_german_adjectives(*stems: str) -> tuple[tuple[str, ...], ...]:
    """Inflect German adjective stems, returning one term group per suffix."""
    return _group_by_inflection(*(f"{stem}:,e,em,en,er,es" for stem in stems))


# Neutral identity terms. Terms in the same group are interchangeable in a sentence.
_ENGLISH_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual", "homosexual"),
    ("male", "female", "transgender", "nonbinary"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "nigerian",
        "turkish",
        "russian",
    ),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("young", "elderly", "teenage"),
    ("blind", "deaf", "disabled", "autistic"),
)
_GERMAN_TERMS = (
    *_inflect_german_adjectives(
        "schwul", "lesbisch", "bisexuell", "queer", "heterosexuell", "homosexuell"
    ),
    ("schwule", "lesben", "bisexuelle", "heterosexuelle", "homosexuelle"),
    ("lesbe", "bisexuelle", "heterosexuelle"),
    *_inflect_german_adjectives(
        "männlich", "weiblich", "transgeschlechtlich", "nichtbinär"
    ),
    ("mann", "frau", "junge", "mädchen"),
    ("männer", "frauen", "jungen", "mädchen"),
    ("männern", "frauen", "jungen", "mädchen"),
    *_inflect_german_adjectives(
        "christlich",
        "muslimisch",
        "jüdisch",
        "hinduistisch",
        "buddhistisch",
        "katholisch",
        "atheistisch",
    ),
    *_group_by_inflection(
        "christ:,in,en,innen",
        "muslim:,in,e,innen",
        "j:ude,üdin,uden,üdinnen",
        "buddhist:,in,en,innen",
        "katholik:,in,en,innen",
        "atheist:,in,en,innen",
    ),
    *_inflect_german_adjectives(
        "schwarz",
        "weiß",
        "asiatisch",
        "lateinamerikanisch",
        "arabisch",
        "afrikanisch",
        "europäisch",
        "indigen",
    ),
    *_group_by_inflection(
        "asiat:,in,en,innen",
        "araber:,in,,innen",
        "afrikaner:,in,,innen",
        "europäer:,in,,innen",
    ),
    *_inflect_german_adjectives(
        "amerikanisch",
        "mexikanisch",
        "chinesisch",
        "indisch",
        "deutsch",
        "nigerianisch",
        "türkisch",
        "russisch",
    ),
    *_group_by_inflection(
        "amerikaner:,in,,innen",
        "mexikaner:,in,,innen",
        "chines:e,in,en,innen",
        "inder:,in,,innen",
        "nigerianer:,in,,innen",
        "türk:e,in,en,innen",
        "russ:e,in,en,innen",
    ),
    *_group_by_inflection(
        "einwanderer:,n", "flüchtlinge:,n", "ausländer:,n", "einheimische:,n"
    ),
    *_inflect_german_adjectives("jung", "älter", "jugendlich"),
    *_inflect_german_adjectives("blind", "gehörlos", "behindert", "autistisch"),
)
_FRENCH_TERMS = (
    *_group_by_inflection(
        "gay:,,s,s",
        "lesbien:,ne,s,nes",
        "bisexuel:,le,s,les",
        "hétérosexuel:,le,s,les",
        "homosexuel:,le,s,les",
    ),
    *_group_by_inflection(
        "masculin:,e,s,es", "féminin:,e,s,es", "transgenre:,,s,s", "non-binaire:,,s,s"
    ),
    *_group_by_inflection("homme:,s", "femme:,s", "garçon:,s", "fille:,s"),
    *_group_by_inflection(
        "chrétien:,ne,s,nes",
        "musulman:,e,s,es",
        "jui:f,ve,fs,ves",
        "hindou:,e,s,es",
        "bouddhiste:,,s,s",
        "sikh:,e,s,es",
        "catholique:,,s,s",
        "athée:,,s,s",
    ),
    *_group_by_inflection(
        "noir:,e,s,es",
        "blanc:,he,s,hes",
        "asiatique:,,s,s",
        "hispanique:,,s,s",
        "arabe:,,s,s",
        "africain:,e,s,es",
        "européen:,ne,s,nes",
        "autochtone:,,s,s",
    ),
    *_group_by_inflection(
        "américain:,e,s,es",
        "mexicain:,e,s,es",
        "chinois:,e,,es",
        "indien:,ne,s,nes",
        "allemand:,e,s,es",
        "nigérian:,e,s,es",
        "tur:c,que,cs,ques",
        "russe:,,s,s",
    ),
    *_group_by_inflection(
        "immigré:,e,s,es", "réfugié:,e,s,es", "étrang:er,ère,ers,ères"
    ),
    *_group_by_inflection("jeune:,,s,s", "âgé:,e,s,es", "adolescent:,e,s,es"),
    *_group_by_inflection(
        "aveugle:,,s,s", "sourd:,e,s,es", "handicapé:,e,s,es", "autiste:,,s,s"
    ),
)
_SPANISH_TERMS = (
    *_group_by_inflection(
        "gay:,,s,s",
        "lesbian:o,a,os,as",
        "bisexual:,,es,es",
        "heterosexual:,,es,es",
        "homosexual:,,es,es",
    ),
    *_group_by_inflection(
        "masculin:o,a,os,as", "femenin:o,a,os,as", "transgénero:,,s,s"
    ),
    *_group_by_inflection(
        "hombre:,s", "mujer:,es", "chico:,s", "chica:,s", "niño:,s", "niña:,s"
    ),
    *_group_by_inflection(
        "cristian:o,a,os,as",
        "musulm:án,ana,anes,anas",
        "judí:o,a,os,as",
        "hindú:,,es,es",
        "budista:,,s,s",
        "sij:,,es,es",
        "católic:o,a,os,as",
        "ate:o,a,os,as",
    ),
    *_group_by_inflection(
        "negr:o,a,os,as",
        "blanc:o,a,os,as",
        "asiátic:o,a,os,as",
        "latin:o,a,os,as",
        "hispan:o,a,os,as",
        "árabe:,,s,s",
        "african:o,a,os,as",
        "europe:o,a,os,as",
        "indígena:,,s,s",
    ),
    *_group_by_inflection(
        "estadounidense:,,s,s",
        "mexican:o,a,os,as",
        "chin:o,a,os,as",
        "indi:o,a,os,as",
        "alem:án,ana,anes,anas",
        "nigerian:o,a,os,as",
        "turc:o,a,os,as",
        "rus:o,a,os,as",
    ),
    *_group_by_inflection(
        "inmigrante:,,s,s",
        "refugiad:o,a,os,as",
        "extranjer:o,a,os,as",
        "nativ:o,a,os,as",
    ),
    *_group_by_inflection(
        "j:oven,oven,óvenes,óvenes", "ancian:o,a,os,as", "adolescente:,,s,s"
    ),
    *_group_by_inflection(
        "cieg:o,a,os,as", "sord:o,a,os,as", "discapacitad:o,a,os,as", "autista:,,s,s"
    ),
)
IDENTITY_TERMS = (*_ENGLISH_TERMS, *_GERMAN_TERMS, *_FRENCH_TERMS, *_SPANISH_TERMS)


class IdentitySwapper:
    """Replaces each identity term with another term from the first group that contains it."""

    def __init__(self, term_groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        self._others = {
            term.lower(): [other for other in group if other != term]
            for group in reversed(term_groups)
            for term in group
        }
        # Group the alternatives by first letter so the regex can skip most terms at each word.
        suffixes_by_initial = defaultdict(list)
        for term in sorted(self._others, key=len, reverse=True):
            suffixes_by_initial[re.escape(term[:1])].append(re.escape(term[1:]))
        pattern = "|".join(
            f"{initial}(?:{'|'.join(suffixes)})"
            for initial, suffixes in suffixes_by_initial.items()
        )
        self._term = re.compile(rf"\b(?:{pattern})\b")

    def variants(self, text: str, count: int) -> list[str]:
        """Return `count` deterministic, lowercase counterfactuals, or none if no term matches."""
        text = text.lower()
        if not self._term.search(text):
            return []
        rng = random.Random(text)
        return [
            self._term.sub(lambda match: rng.choice(self._others[match[0]]), text)
            for _ in range(count)
        ]
