regexp_replace(regexp_replace(regexp_replace(
        w, '(^|[aeiou])y', '\1c', 'g'), '[^aeiouy]', 'c', 'g'), '[aeiouy]', 'v', 'g')
