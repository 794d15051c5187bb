from heatline.llm.decontamination import Benchmark


def test_dotted_capitals_keep_words_in_place():
    """The texts are made up for the test."""
    item = "İstanbul iki kıta üzerinde kurulu olan büyük bir şehir"
    index = Benchmark([(7, item)])
    for copy in (item, item.lower()):
        text = f"İzmir ve İstanbul, İznik: {copy}"
        [(item_id, distance, _, start, end)] = index.matches(text)
        assert (item_id, distance, text[start:end]) == (7, 0, copy)
