-- The objects whose presence makes an image show a product.
SELECT [
    'bottle', 'cup', 'bowl', 'vase', 'book', 'scissors', 'toothbrush', 'hair drier', 'handbag',
    'backpack', 'suitcase', 'umbrella', 'tie', 'laptop', 'cell phone', 'remote', 'keyboard',
    'mouse', 'clock', 'potted plant'
] AS names
