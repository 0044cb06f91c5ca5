"""Jobs for the image datasets: flowers, handwritten digits, pets and camera frames."""
