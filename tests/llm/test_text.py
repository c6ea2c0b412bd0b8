"""Helpers that text operators keep in Python workers."""

from tripstar.llm.text import begin_task, kept_helper


def test_a_helper_stays_until_a_task_does_not_use_it():
    made = []

    def start():
        return kept_helper("made-up helper", lambda: made.append(1) or object())

    first = begin_task(start)
    assert begin_task(start) is first and len(made) == 1
    begin_task(lambda: None)
    assert begin_task(start) is not first and len(made) == 2
