"""Object detection class labels and the image categories derived from them."""

PERSON = "person"

# Class label of the placeholder row for an image with no bounding boxes.
NO_DETECTION = "no_detection"

# Classes that count as a product when categorising an image.
PRODUCT_CLASSES = (
    "bottle",
    "cup",
    "bowl",
    "vase",
    "book",
    "scissors",
    "toothbrush",
    "hair drier",
    "handbag",
    "backpack",
    "suitcase",
    "umbrella",
    "tie",
    "laptop",
    "cell phone",
    "remote",
    "keyboard",
    "mouse",
    "clock",
    "potted plant",
)

# Subset of the product classes that the detection fact table groups as product_related.
PRODUCT_RELATED_CLASSES = (
    "bottle",
    "cup",
    "bowl",
    "vase",
    "book",
    "scissors",
    "toothbrush",
    "hair drier",
    "handbag",
    "backpack",
    "suitcase",
    "umbrella",
    "laptop",
    "cell phone",
)

# In order: person and product, product only, person only, neither.
IMAGE_CATEGORIES = ("promotional", "product_display", "lifestyle", "other")
