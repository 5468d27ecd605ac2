import numpy as np

from tarn.llm.bytetext import ByteText


def test_patterned_texts_have_identities_of_their_own():
    """Thue-Morse strings and their complements agree modulo powers of two."""
    bits = np.array([bin(k).count("1") % 2 for k in range(4096)], np.uint8)
    text = ByteText(np.concatenate([97 + bits, 98 - bits]), np.array([0, 4096, 8192]))
    for size in (1024, 2048, 4096):
        one, other = text.identities(np.array([0, 4096]), np.array([size, 4096 + size]))
        assert one != other
    again = ByteText(text.data[4096:], np.array([0, 4096]))
    assert again.identities(np.array([5]), np.array([900]))[0] == text.identities(np.array([4101]), np.array([4996]))[0]
