"""NumPy helpers that process individual images inside Spark tasks.

Pixel arrays have shape (3, height, width) and hold RGB values from 0 to 255.
"""
