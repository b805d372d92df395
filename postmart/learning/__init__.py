"""Machine learning models that infer channel types, image categories, view counts and themes."""
