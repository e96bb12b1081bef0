import numpy as np

from tradelens.llm.toxicity import CLASSES, ORDER, ToxicityModel, plain_words


def test_words_late_in_a_long_spaced_out_run_are_scored():
    # Made-up text: a harmless word many times, then one that counts as toxic here, all in spaced-out letters.
    costs = np.full([CLASSES] * ORDER, 1.0, np.float32)
    run = " ".join("window" * 60 + "grumbleton")
    assert "".join(plain_words(run, costs)) == "window" * 60 + "grumbleton"
    # Words can only be told apart if a gap is likely after the "w" that ends one.
    costs[:, ord("o") - 96, ord("w") - 96, 0] = 0.0
    costs[ord("o") - 96, ord("w") - 96, 0, :] = 0.0
    assert plain_words(run, costs)[-1] == "grumbleton"
    assert ToxicityModel(costs, {"": 0.1, "grumb": 0.9}).score(run) == 0.9
