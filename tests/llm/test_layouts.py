"""Layouts of chat records, on turns made up for these tests."""

from vigil.llm import chat


def test_further_fields_do_not_hide_a_layout():
    said = [("user", "a"), ("assistant", "b")]
    assert chat.turns({"id": 7, "conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}) == said
    messages = [{"role": "user", "content": "a", "name": "x"}, {"role": "assistant", "content": "b"}]
    assert chat.turns({"prompt": "a", "messages": messages}) == said
    assert chat.turns({"instruction": "s", "input": "a", "output": "b", "id": 1}) == [("system", "s"), *said]
    assert chat.turns({"messages": []}) == chat.turns({"conversations": [], "id": 1}) == []


def test_texts_in_parts_and_unknown_layouts_have_no_turns():
    whole = {"role": "user", "content": "a"}
    for messages in ([whole, {"role": "user", "content": [{"type": "text"}]}], [whole, "b"], "b", {}, None):
        assert chat.turns({"messages": messages}) is None
    assert chat.turns({"id": 1}) is None and chat.turns([]) is None and chat.turns("messages") is None
