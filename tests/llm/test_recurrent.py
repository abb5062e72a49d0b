"""Training of the recurrent text model."""

from __future__ import annotations

import numpy as np

from martstar.llm import recurrent


class Recorder:
    """Stands for the model: keeps what it is to learn, and counts each lane's steps in its state."""

    def __init__(self):
        self.pairs, self.steps = [], 0

    def learn(self, before, after, state, rate):
        assert 0 < rate <= 0.002 and (state == self.steps).all()
        real = after >= 0
        self.pairs += zip(before[real].tolist(), after[real].tolist())
        self.steps += len(before)
        return state + len(before)


def test_training_reads_whole_texts_with_state_carried_on():
    sizes = [5000, 1, 73, 0, *range(1, 300)]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    classes = np.random.default_rng(1).integers(0, recurrent.END, starts[-1])
    model = Recorder()
    assert recurrent.learn_texts(model, classes, starts, 0.002) == len(classes)
    texts = [classes[a:b].tolist() for a, b in zip(starts, starts[1:])]
    want = [pair for text in texts for pair in zip([recurrent.END, *text], text)]
    assert sorted(model.pairs) == sorted(want)
