"""Word-level features for the toxicity model: deobfuscation, lexicon matching and term counts."""

from string import ascii_letters, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    Texts,
    build_byte_mask,
    count_per_segment,
    text_batch_slices,
)
from shelfcast.llm.training import prior_log_odds, sigmoid

# Common English insults and profanity. Other languages and corpus-specific slang are learned from the labels.
INSULTS = (
    "asshole bastard bitch bullshit clown creep cretin disgusting dumb dumbass fool fuck fucking idiot idiotic "
    "idiots imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless"
).split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
).split()

PROXIMITY_WORDS = 5
STEM_LENGTHS = (7, 6, 5, 4, 3)

_LOOKALIKES = "013457@$"
_LETTERS_MEANT = "oieastas"
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_LOOKALIKES.encode(), _LETTERS_MEANT.encode()), np.uint8
)
_IS_WORD_BYTE = build_byte_mask(ascii_letters + digits + "@$*", beyond_ascii=True)
_STRIP_CHARS = "@$*“”„‘’«»¡¿…–—\u00a0"
_IS_LETTER = build_byte_mask(ascii_letters, beyond_ascii=True)
_IS_DISGUISE = build_byte_mask(_LOOKALIKES + "*")
_COUNTED_BYTES = [
    build_byte_mask(characters)
    for characters in (ascii_uppercase, "!", "?", punctuation)
]

# A lexicon entry must gain 7 nats of log-likelihood under the hypothesis that 90% of its occurrences are in toxic
# texts. Each text contributes at most three occurrences of a word.
_CLAIMED_PRECISION = 0.9
_LEAST_GAIN = 7.0
_USES_PER_TEXT = 3
_WORTH_KEPT = 0.7

# Added to each text's word count in the smoothed density, so that one match in a very short text does not inflate it.
_SMOOTHING_WORDS = 100


class Lexicon(NamedTuple):
    """Words that match exactly, and stems that match as a prefix of any longer word."""

    words: tuple[str, ...] = ()
    stems: tuple[str, ...] = ()


class Words:
    """A batch of texts split into words. ``forms`` has each distinct word normalised, e.g. ``1D1000T`` to ``idiot``."""

    def __init__(self, texts: pa.Array):
        self._texts = Texts.of(texts)
        words, self._bounds = self._texts.words(_IS_WORD_BYTE)
        self._numbers = words.indices.to_numpy()
        self._written = pc.utf8_trim(words.dictionary, _STRIP_CHARS)
        data, offsets = Texts.of(pc.utf8_lower(self._written))
        letters = _DEOBFUSCATION_TABLE.take(data)
        is_repeat = np.concatenate(
            [[False], (letters[1:] == letters[:-1]) & (letters[1:] < 0x80), [False]]
        )
        is_repeat[offsets] = False
        is_elongation = (is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1)))[
            : len(letters)
        ]
        n_dropped = np.searchsorted(np.flatnonzero(is_elongation), offsets)
        self.forms = Texts(letters[~is_elongation], offsets - n_dropped).to_arrow()
        self._is_stretched = np.diff(n_dropped) > 0
        has_letter, has_obfuscation = (
            count_per_segment(mask.take(data), offsets) > 0
            for mask in (_IS_LETTER, _IS_DISGUISE)
        )
        self._is_disguised = has_letter & has_obfuscation

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, form index and occurrence count of each (text, form) pair."""
        text_idx = np.repeat(np.arange(len(self._bounds) - 1), np.diff(self._bounds))
        pairs, counts = np.unique(text_idx << 32 | self._numbers, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def features(self, learned_lexicon: Lexicon) -> np.ndarray:
        """Return a dense feature matrix with one row per text."""
        n_words = np.maximum(np.diff(self._bounds), 1)
        n_bytes = np.maximum(np.diff(self._texts.bounds), 1)
        is_insult = self._in(Lexicon(INSULTS))
        is_learned = self._in(learned_lexicon)
        is_toxic = is_insult | is_learned
        is_pronoun = self._in(Lexicon(SECOND_PERSON))
        is_uppercase = pc.utf8_is_upper(self._written).to_numpy(zero_copy_only=False)
        hits = [
            self._count(mask)
            for mask in (is_toxic, is_insult, is_learned, is_toxic & self._is_disguised)
        ]
        style_counts = [
            self._count(mask)
            for mask in (
                is_pronoun,
                is_uppercase,
                self._is_disguised,
                self._is_stretched,
            )
        ]
        char_counts = [
            count_per_segment(mask.take(self._texts.data), self._texts.bounds)
            for mask in _COUNTED_BYTES
        ]
        rates = [
            *(count / n_words for count in hits + style_counts),
            *(count / n_bytes for count in char_counts),
        ]
        smoothed_density = hits[0] / (n_words + _SMOOTHING_WORDS)
        return np.column_stack(
            [smoothed_density, *hits, *self._aim(is_toxic, is_pronoun), *rates]
        )

    def _in(self, lexicon: Lexicon) -> np.ndarray:
        matches = pc.is_in(self.forms, pa.array(lexicon.words, self.forms.type))
        for length in set(map(len, lexicon.stems)):
            matches = pc.or_(
                matches,
                pc.is_in(
                    _stems(self.forms, length), pa.array(lexicon.stems, self.forms.type)
                ),
            )
        return matches.to_numpy(zero_copy_only=False)

    def _count(self, form_mask: np.ndarray) -> np.ndarray:
        return count_per_segment(form_mask.take(self._numbers), self._bounds)

    def _aim(
        self, is_toxic: np.ndarray, is_pronoun: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's count of toxic words near a second-person pronoun, and the inverse minimum distance."""
        toxic_pos, pronoun_pos = (
            np.flatnonzero(mask.take(self._numbers)) for mask in (is_toxic, is_pronoun)
        )
        pronoun_pos = np.concatenate([[-1], pronoun_pos, [len(self._numbers)]])
        text_idx = np.searchsorted(self._bounds, toxic_pos, "right") - 1
        next_idx = np.searchsorted(pronoun_pos, toxic_pos, "right")
        prev_pronoun = pronoun_pos[next_idx - 1]
        next_pronoun = pronoun_pos[next_idx]
        distance = np.minimum(
            np.where(
                prev_pronoun >= self._bounds[text_idx], toxic_pos - prev_pronoun, np.inf
            ),
            np.where(
                next_pronoun < self._bounds[text_idx + 1],
                next_pronoun - toxic_pos,
                np.inf,
            ),
        )
        proximity = np.zeros(len(self._bounds) - 1)
        np.maximum.at(proximity, text_idx, 1 / np.maximum(distance, 1))
        return (
            np.bincount(
                text_idx[distance <= PROXIMITY_WORDS], minlength=len(proximity)
            ),
            proximity,
        )


class LexiconLearner:
    """Learns the words and stems that predict toxicity in a labelled sample, optionally holding out one fold."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, folds: np.ndarray):
        self._labels, self._folds = labels, folds
        forms, text_idx, form_idx, counts = _count_term_frequencies(texts)
        net_toxic_counts = np.bincount(
            form_idx, np.where(labels[text_idx] == 1, counts, -counts), len(forms)
        )
        self._entries, postings = [], []
        for length in (None, *STEM_LENGTHS):
            terms = (_stems(forms, length) if length else forms).dictionary_encode()
            term_idx = terms.indices.to_numpy()
            is_candidate = np.bincount(term_idx, net_toxic_counts) > _USES_PER_TEXT
            is_candidate &= pc.utf8_length(terms.dictionary).to_numpy() > 0
            pair_idx = np.flatnonzero(is_candidate[term_idx][form_idx])
            postings.append(
                (
                    pair_idx,
                    len(self._entries)
                    + np.cumsum(is_candidate)[term_idx[form_idx[pair_idx]]]
                    - 1,
                )
            )
            self._entries += [
                (entry, bool(length))
                for entry in terms.dictionary.filter(is_candidate).to_pylist()
            ]
        pair_idx, self._entry = map(np.concatenate, zip(*postings))
        self._text = text_idx[pair_idx]
        self._form = form_idx[pair_idx]
        self._uses = counts[pair_idx]

    def lexicon(self, held_out_fold: int | None = None) -> Lexicon:
        """Greedily select the highest-gain entry, zero its counts, downweight toxic texts containing it, and repeat.

        Downweighting limits a text and its near-duplicates to contributing a few of their rare words, while a word
        that identifies toxic texts not yet covered is always selected.
        """
        is_train = self._folds != held_out_fold
        base_rate = sigmoid(prior_log_odds(self._labels[is_train]))
        precision = max(_CLAIMED_PRECISION, (1 + base_rate) / 2)
        weights = (
            np.log(
                np.where(
                    self._labels == 1,
                    precision / base_rate,
                    (1 - precision) / (1 - base_rate),
                )
            )
            * is_train
        )
        counts, selected = self._uses.copy(), []
        while (
            gains := np.bincount(self._entry, weights[self._text] * counts, 1)
        ).max() >= _LEAST_GAIN:
            selected.append(self._entries[gains.argmax()])
            is_best_entry = self._entry == gains.argmax()
            counts[np.isin(self._form, self._form[is_best_entry])] = 0
            weights[
                self._text[is_best_entry & (weights[self._text] > 0)]
            ] *= _WORTH_KEPT
        return Lexicon(
            *(
                tuple(entry for entry, is_stem in selected if is_stem == flag)
                for flag in (False, True)
            )
        )


def _count_term_frequencies(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word forms, and the text index, form index and capped count of each (text, form) pair."""
    forms = [pa.array([], pa.large_string())]
    triples = [np.empty((3, 0), np.int32)]
    form_offset = 0
    for row_slice in text_batch_slices(texts):
        words = Words(texts[row_slice])
        text_idx, form_idx, counts = words.counted()
        forms.append(words.forms)
        triples.append(
            np.stack(
                [
                    text_idx + row_slice.start,
                    form_idx + form_offset,
                    counts.clip(max=_USES_PER_TEXT),
                ],
                dtype=np.int32,
            )
        )
        form_offset += len(words.forms)
    encoded_forms, (text_idx, form_idx, counts) = pa.concat_arrays(
        forms
    ).dictionary_encode(), np.hstack(triples)
    return (
        encoded_forms.dictionary,
        text_idx,
        encoded_forms.indices.to_numpy()[form_idx],
        counts,
    )


def _stems(forms: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each form longer than ``length``, and an empty string otherwise."""
    return pc.if_else(
        pc.greater(pc.utf8_length(forms), length),
        pc.utf8_slice_codeunits(forms, 0, length),
        "",
    )
