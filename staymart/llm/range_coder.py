"""Adaptive context-mixing range coder for compressing blocks of token ids.

Each id is modelled by three predictors. Order 0 tracks the frequency of every id; orders 1 and 2
each predict the id that usually follows the previous one or two. The predictions are mixed as

    P(id) = w0 * P0(id) + w1 * [id == order-1 prediction] + w2 * [id == order-2 prediction],

with separate weights learned for each pair of confidence levels. The decoder rebuilds the same
model from the ids it has decoded, so no model is stored and every block starts with a fresh one.

A block is split into lanes of consecutive ids. Each lane has its own range coder and all lanes
share the model, so each step codes one id per lane with a few vectorised operations. All arithmetic
is exact, and the output is platform-independent.
"""

import struct

import numpy as np

from staymart.llm.tasks import lengths_to_offsets

_COUNT_BITS, _WEIGHT_BITS = 20, 8
_PRECISION = _COUNT_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << (_COUNT_BITS - 1)

_IDS_PER_LANE = 512
_PAIR_SLOTS = 1 << 18
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_STATES = 1 << 2 * _CONFIDENCE_BITS
# Mixing weights are updated on each of the first N steps, then on every Nth step.
_WEIGHT_INTERVAL = 16

_WORD_BITS = np.uint64(32)
_RENORM_THRESHOLD = np.uint64(1 << 32)
# Id count and vocabulary size. The header is followed by the per-lane word counts, then the words.
_HEADER = struct.Struct("<QI")


class _ContextPredictor:
    """Predicts the next id for each context, with a saturating confidence counter.

    A hit increments the counter and a miss decrements it. When it reaches zero, the prediction is
    replaced. If several lanes update the same context in one step, the last lane's update is kept.
    """

    def __init__(self, slots: int):
        self._table = np.zeros(slots, np.int32)

    def predict(self, slots: np.ndarray) -> None:
        self._slots, self._entries = slots, self._table.take(slots, mode="wrap")
        self.guess, self.trust = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        confidence = self.trust.astype(np.int8)
        miss = ~hit
        delta = (hit & (confidence < _MAX_CONFIDENCE)).view(np.int8) - miss.view(
            np.int8
        )
        entries = self._entries + delta
        entries += ((ids << _CONFIDENCE_BITS | 1) - entries) * (
            miss & (confidence <= 1)
        )
        self._table.put(self._slots, entries, mode="wrap")


class _ProbabilityModel:
    """Maps each id to a subinterval of [0, 2**_PRECISION) proportional to its probability."""

    def __init__(self, vocab_size: int, num_lanes: int):
        self._first = _ContextPredictor(vocab_size)
        self._second = _ContextPredictor(_PAIR_SLOTS)
        self._last = self._before = np.zeros(num_lanes, np.intp)
        self._counts = np.zeros(vocab_size, np.int64)
        self._uncounted = []
        self._credit = np.outer([8, 1, 1], np.full(_NUM_STATES, 1 << _WEIGHT_BITS))
        self._steps = 0
        self._rescale_counts()
        self._rescale_weights()

    def _rescale_counts(self) -> None:
        smoothed = 16 * self._counts + 1
        scale = (1 << _COUNT_BITS) - len(smoothed)
        self._widths = (1 + smoothed * scale // smoothed.sum()).astype(np.int32)
        self._starts = lengths_to_offsets(self._widths).astype(np.int32)
        self._id_at = None

    def _rescale_weights(self) -> None:
        scale = (1 << _WEIGHT_BITS) - len(self._credit)
        _, weight1, weight2 = 1 + self._credit * scale // self._credit.sum(axis=0)
        self._weight_pairs = (weight1 << _WEIGHT_BITS | weight2).astype(np.int32)

    def predict(self) -> None:
        """Look up each lane's two predictions and the mixing weights for its confidence state."""
        self._first.predict(self._last)
        self._second.predict((self._before * 40503 + self._last) & (_PAIR_SLOTS - 1))
        self._state = self._first.trust << _CONFIDENCE_BITS | self._second.trust
        packed = self._weight_pairs.take(self._state, mode="wrap")
        weight1 = packed >> _WEIGHT_BITS
        weight2 = packed & ((1 << _WEIGHT_BITS) - 1)
        self._base = (1 << _WEIGHT_BITS) - weight1 - weight2
        self._bonus = weight1 << _COUNT_BITS, weight2 << _COUNT_BITS

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain `points`.

        Subtracts the probability mass added by orders 1 and 2, then looks up the order-0 table.
        """
        if self._id_at is None:
            ids = np.arange(
                len(self._widths), dtype=np.min_scalar_type(len(self._widths))
            )
            self._id_at = np.repeat(ids, self._widths)
        prediction1 = self._first.guess
        prediction2 = self._second.guess
        in_order = prediction1 <= prediction2
        offset1 = points - self._base * self._starts.take(prediction1, mode="wrap")
        offset1 -= self._bonus[1] * ~in_order
        offset2 = points - self._base * self._starts.take(prediction2, mode="wrap")
        offset2 -= self._bonus[0] * in_order
        for offset, bonus in zip((offset1, offset2), self._bonus):
            points = points - np.minimum(offset & ~(offset >> 31), bonus)
        return self._id_at.take(
            (points / self._base).astype(np.intp), mode="clip"
        ).astype(np.int32)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with `ids` and return their pre-update interval starts and widths."""
        indices = ids.astype(np.intp)
        starts = self._base * self._starts.take(indices, mode="wrap")
        components = [self._base * self._widths.take(indices, mode="wrap")]
        for predictor, bonus in zip((self._first, self._second), self._bonus):
            hit = predictor.guess == ids
            starts += bonus * (predictor.guess < ids)
            components.append(bonus * hit)
            predictor.learn(ids, hit)
        widths = components[0] + components[1] + components[2]

        self._steps += 1
        self._before, self._last = self._last, indices
        self._uncounted.append(ids)
        if self._steps < _WEIGHT_INTERVAL or self._steps % _WEIGHT_INTERVAL == 0:
            self._learn_weights(components, widths)
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._learn_counts()
        return starts.astype(np.uint64), widths.astype(np.uint64)

    def _learn_weights(self, components: list[np.ndarray], widths: np.ndarray) -> None:
        """Update mixing weights from each predictor's share of the observed ids' probability."""
        self._credit -= self._credit >> 2
        for credit, component in zip(self._credit, components):
            share = np.floor(component / widths * (1 << _WEIGHT_BITS))
            credit += np.bincount(self._state, share, _NUM_STATES).astype(np.int64)
        self._rescale_weights()

    def _learn_counts(self) -> None:
        self._counts += np.bincount(
            np.concatenate(self._uncounted), minlength=len(self._counts)
        )
        self._uncounted.clear()
        self._rescale_counts()


def _get_lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the lane and step counts for `num_ids` ids. The last lane is padded with id 0."""
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode(ids: np.ndarray) -> bytes:
    """Compress token ids in the range [0, `MAX_VOCABULARY`)."""
    vocab_size = int(ids.max(initial=0)) + 1
    if vocab_size > MAX_VOCABULARY or ids.min(initial=0) < 0:
        raise ValueError(f"token ids must lie between 0 and {MAX_VOCABULARY - 1}")
    num_lanes, num_steps = _get_lane_shape(len(ids))
    padded_ids = np.pad(
        ids.astype(np.int32, copy=False), (0, num_lanes * num_steps - len(ids))
    )
    model = _ProbabilityModel(vocab_size, num_lanes)

    # Each lane's output is one big integer, stored as 32-bit words. Carries are recorded as they
    # occur and propagated at the end. `cursor` is the flat index of each lane's next word.
    words = np.zeros((num_steps + 1) * num_lanes, np.uint32)
    carries = []
    cursor = np.arange(num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    span = np.full(num_lanes, 2**64 - 1, np.uint64)

    def add_to_low(amount: np.ndarray) -> None:
        np.add(low, amount, out=low)
        carries.append(cursor.compress(low < amount) - num_lanes)

    for step_ids in padded_ids.reshape(num_lanes, num_steps).T.copy():
        model.predict()
        starts, widths = model.observe(step_ids)
        span >>= _PRECISION
        add_to_low(span * starts)
        span *= widths
        (renorm_lanes,) = (span < _RENORM_THRESHOLD).nonzero()
        write_pos = cursor[renorm_lanes]
        renorm_low = low[renorm_lanes]
        words[write_pos], cursor[renorm_lanes] = (
            renorm_low >> _WORD_BITS,
            write_pos + num_lanes,
        )
        low[renorm_lanes] = renorm_low << _WORD_BITS
        span[renorm_lanes] <<= _WORD_BITS
    # The range is at least 2**32 wide, so it contains a value whose low word is 0. Round up to that
    # value and omit the low word.
    add_to_low(_RENORM_THRESHOLD - np.uint64(1))
    words[cursor] = low >> _WORD_BITS
    carry_idx = np.concatenate(carries)
    while len(carry_idx):
        words[carry_idx] += 1
        carry_idx = carry_idx[words[carry_idx] == 0] - num_lanes

    word_counts = cursor // num_lanes + 1
    lane_words = words.reshape(-1, num_lanes)[: word_counts.max()].T
    stream = lane_words[np.arange(lane_words.shape[1]) < word_counts[:, None]].astype(
        "<u4"
    )
    return (
        _HEADER.pack(len(ids), vocab_size)
        + word_counts.astype("<u2").tobytes()
        + stream.tobytes()
    )


def decode(encoded: bytes | memoryview) -> np.ndarray:
    """Decompress the output of `encode` into the original token ids."""
    num_ids, vocab_size = _HEADER.unpack_from(encoded)
    num_lanes, num_steps = _get_lane_shape(num_ids)
    lane_offsets = lengths_to_offsets(
        np.frombuffer(encoded, "<u2", num_lanes, _HEADER.size)
    )
    stream = np.frombuffer(encoded, "<u4", offset=_HEADER.size + 2 * num_lanes)
    words = np.insert(stream, lane_offsets[1:], 0)
    cursor = lane_offsets[:-1] + np.arange(num_lanes) + 2
    code = words[cursor - 2].astype(np.uint64) << _WORD_BITS | words[cursor - 1]
    span = np.full(num_lanes, 2**64 - 1, np.uint64)
    model = _ProbabilityModel(vocab_size, num_lanes)

    decoded_ids = np.empty((num_steps, num_lanes), np.int32)
    for step_ids in decoded_ids:
        model.predict()
        span >>= _PRECISION
        step_ids[:] = model.locate((code // span).astype(np.int32))
        starts, widths = model.observe(step_ids)
        code -= span * starts
        span *= widths
        (renorm_lanes,) = (span < _RENORM_THRESHOLD).nonzero()
        read_pos = cursor[renorm_lanes]
        code[renorm_lanes], cursor[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS | words[read_pos],
            read_pos + 1,
        )
        span[renorm_lanes] <<= _WORD_BITS
    return decoded_ids.T.ravel()[:num_ids]
