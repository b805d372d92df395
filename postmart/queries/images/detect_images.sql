-- uses: stand_in_boxes
SELECT * EXCLUDE (file_path) FROM stand_in_boxes
