"""Term extraction, and lexicon and regex labelling functions that vote toxic or abstain."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daymark.llm.ragged import Ragged, split_words

STEM_LENGTHS = range(3, 8)

# Abusive words and stems, by category and language.
LEXICONS = {
    "insults": "cretin dumbass idiot idiot* imbecile jerk loser losers moron moron* scum scumbag",
    "contempt": "despicable disgusting dumb pathetic stupid vile worthless",
    "profanity": "asshole bastard bitch bitches bullshit cunt fuck fuck* shit shitty wanker",
    "insults_de_fr_es": "arschloch dummkopf hurensohn wichser abruti connard enculé salope "
    "cabrón estúpido gilipollas imbécil pendejo",
}

# Abusive phrases, matched against the lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?"
    r"(?:clown|freak|garbage|pig|trash)\b",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:hurt|kill|strangle) you\b",
    "dismissal": r"\b(?:kill yourself|go to hell|drop dead|shut the \w+ up|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole)",
}


class Terms:
    """Lowercased terms extracted from a batch of texts. Null texts have no terms.

    There are three term types: ``idiots`` matches a whole word, ``idio*`` matches a longer word
    with that prefix, and ``idio**`` requires two distinct such words. The last distinguishes a
    family of slurs from a harmless word that happens to share their stem.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.lowered = pc.utf8_lower(texts.fill_null(""))
        normalized = pc.replace_substring_regex(self.lowered, r"[^\pL\pM\pN ]+", " ")
        unique_words, self._words = split_words(normalized)
        word_lengths = pc.utf8_length(unique_words)
        term_arrays = [unique_words]
        for stem_length in STEM_LENGTHS:
            longer_words = pc.if_else(
                pc.greater(word_lengths, stem_length), unique_words, None
            )
            stems = pc.utf8_slice_codeunits(longer_words, 0, stem_length)
            term_arrays.append(pc.binary_join_element_wise(stems, "*", ""))
        encoded = pa.concat_arrays(term_arrays).dictionary_encode()
        self._singles = encoded.dictionary
        self._of_word = (
            encoded.indices.fill_null(-1).to_numpy().reshape(len(term_arrays), -1).T
        )

    def every(self) -> tuple[pa.Array, Ragged]:
        """Return the batch vocabulary and each text's terms as indices into it."""
        return self._held(self._words, self._of_word)

    def among(self, target_terms: Collection[str]) -> Ragged:
        """Return each text's matching terms as first-occurrence indices into ``target_terms``."""
        base_terms = pa.array(
            [term.replace("**", "*") for term in target_terms], pa.string()
        )
        is_target = np.append(pc.is_in(self._singles, base_terms), False)[self._of_word]
        word_ids = self._words.where(is_target.any(axis=1)[self._words.values])
        vocabulary, term_ids = self._held(
            word_ids, np.where(is_target, self._of_word, -1)
        )
        indices = pc.index_in(
            vocabulary.take(term_ids.values), pa.array(target_terms, pa.string())
        )
        matches = Ragged(indices.fill_null(-1).to_numpy(), term_ids.sizes)
        return matches.where(matches.values >= 0)

    def _held(
        self, word_ids: Ragged, word_to_terms: np.ndarray
    ) -> tuple[pa.Array, Ragged]:
        word_ids = word_ids.distinct()
        term_ids = Ragged(
            word_to_terms.take(word_ids.values, axis=0).ravel(),
            word_ids.sizes * word_to_terms.shape[1],
        )
        term_ids = term_ids.where(term_ids.values >= 0).sorted()
        is_first = term_ids.run_starts()
        # Map the second distinct word with a given stem to that stem's ``**`` term.
        is_second = ~is_first & np.roll(is_first, 1)
        is_repeated = (
            np.bincount(term_ids.values[is_second], minlength=len(self._singles)) > 0
        )
        repeated_stem_ids = np.cumsum(is_repeated) + (len(self._singles) - 1)
        term_ids.values[is_second] = repeated_stem_ids[term_ids.values[is_second]]
        repeated_stems = pc.binary_join_element_wise(
            self._singles.filter(is_repeated), "*", ""
        )
        return pa.concat_arrays([self._singles, repeated_stems]), term_ids.where(
            is_first | is_second
        )


@dataclass(frozen=True)
class Voters:
    """Labelling functions keyed by name: lexicons of space-separated terms, and RE2 patterns."""

    lexicons: Mapping[str, str]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        return [*self.lexicons, *self.patterns]

    @property
    def terms(self) -> list[str]:
        """Sorted distinct terms across all lexicons."""
        return sorted(
            {term for lexicon in self.lexicons.values() for term in lexicon.split()}
        )

    def without(self, excluded_terms: Collection[str]) -> "Voters":
        """Return a copy with ``excluded_terms`` removed from the lexicons."""
        lexicons = {
            name: " ".join(
                term for term in lexicon.split() if term not in excluded_terms
            )
            for name, lexicon in self.lexicons.items()
        }
        return Voters(lexicons, self.patterns)

    def vote(self, terms: Terms) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per voter."""
        lexicons = [set(entries.split()) for entries in self.lexicons.values()]
        vocabulary = self.terms
        matches = terms.among(vocabulary)
        votes = np.zeros((len(matches), len(self.names)), bool)
        for voter_idx, lexicon in enumerate(lexicons):
            in_lexicon = np.array([term in lexicon for term in vocabulary], bool)
            votes[matches.owners()[in_lexicon[matches.values]], voter_idx] = True

        # Prefilter with one combined regex so each pattern only runs on the few matching texts.
        matches_any = pc.match_substring_regex(
            terms.lowered, "|".join(self.patterns.values())
        )
        row_indices = pc.indices_nonzero(matches_any).to_numpy()
        for voter_idx, pattern in enumerate(self.patterns.values(), len(lexicons)):
            votes[row_indices, voter_idx] = pc.match_substring_regex(
                terms.lowered.take(row_indices), pattern
            )
        return votes


DEFAULT_VOTERS = Voters(LEXICONS, PATTERNS)
